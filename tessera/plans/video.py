"""Video jobs over ``video_keypoints`` and ``frame_tags``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import video as V
from tessera.plans.common import output_dir, sub
from tessera.session import checkpointed
from tessera.tables import read_table

RATIO = 0.5
THRESHOLD = 0.01


def adjacent_frame_matches(spark: SparkSession, tables_dir: str, ratio: float = RATIO) -> DataFrame:
    """Ratio-test matches between each frame and the next present frame."""
    kp = read_table(spark, tables_dir, "video_keypoints")
    return V.match_adjacent_frames(kp, ratio).select(
        "video_id", "pair_no", "frame_no", "next_frame_no", "matches")


def video_keyframes(spark: SparkSession, tables_dir: str, ratio: float = RATIO,
                    threshold: float = THRESHOLD, out_dir: str | None = None) -> DataFrame:
    """Keyframes where consecutive frames stop sharing features; each is
    exported with its keypoints and the name '<pair_no>_<ratio>', one folder
    per video."""
    kp = read_table(spark, tables_dir, "video_keypoints")
    # One row per frame pair; materialized once because the per-video maximum
    # and the keyframe rows both read it.
    matches = checkpointed(V.match_adjacent_frames(kp, ratio))
    keys = checkpointed(V.select_keyframes(matches, threshold))
    _export_keyframes(kp, keys, sub(output_dir(spark, "video_keyframes", out_dir), "keyframes"))
    return keys.select("video_id", "frame_no", "pair_no", "ratio", "ts_ms")


def _export_keyframes(kp: DataFrame, keys: DataFrame, path: str) -> None:
    """Each keyframe's keypoints under the name '<pair_no>_<ratio>', one folder per video."""
    named = keys.withColumn("name", F.concat_ws("_", F.col("pair_no").cast("string"),
                                                F.coalesce(F.col("ratio").cast("string"), F.lit("null"))))
    export = V.keypoints_by_frame(kp).join(named.select("video_id", "frame_no", "name"),
                                           ["video_id", "frame_no"])
    # A video's rows together: else every task writes a file for every video.
    export.hint("rebalance", "video_id").write.mode("overwrite").partitionBy("video_id").parquet(path)


def consistent_frame_matches(spark: SparkSession, tables_dir: str, ratio: float = RATIO) -> DataFrame:
    """Matches between neighbouring frames, and how many of them one affine
    movement of the picture explains."""
    checked = V.check_movement(*V.keypoint_matches(read_table(spark, tables_dir, "video_keypoints"), ratio))
    return checked.select("video_id", "pair_no", "frame_no", "next_frame_no", "matches", "n_consistent", "transform")


def video_digest(spark: SparkSession, tables_dir: str, ratio: float = RATIO, threshold: float = THRESHOLD,
                 out_dir: str | None = None) -> DataFrame:
    """Each video's keyframes by geometrically checked matches, with one tag
    each.  Keyframes are exported as in ``video_keyframes``, and their number per
    video is written to ``keyframe_counts``."""
    kp = read_table(spark, tables_dir, "video_keypoints")
    out = output_dir(spark, "video_digest", out_dir)
    checked = checkpointed(V.check_movement(*V.keypoint_matches(kp, ratio)))
    keys = V.select_keyframes(checked.drop("matches").withColumnRenamed("n_consistent", "matches"), threshold)
    times = kp.groupBy("video_id", "frame_no").agg(F.min("ts_ms").alias("ts_ms"))
    keys = checkpointed(keys.drop("ts_ms").join(times, ["video_id", "frame_no"]))
    _export_keyframes(kp, keys, sub(out, "keyframes"))
    keys.groupBy("video_id").agg(F.count(F.lit(1)).alias("n_keyframes")).write.mode("overwrite").parquet(
        sub(out, "keyframe_counts"))
    return V.summarize_keyframes(keys, read_table(spark, tables_dir, "frame_tags")).select(
        "video_id", "frame_no", "pair_no", "ts_ms", "ratio", "tag")


def keyframe_tag_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One tag per tagged keyframe, preferring its top tag unless taken."""
    return V.summarize_tags(read_table(spark, tables_dir, "frame_tags"))


# ------------------------------------------------------ the same results in SQL

MATCHES_SQL = """
WITH kp AS (
    SELECT DISTINCT ON (video_id, frame_no, keypoint_no) video_id, frame_no, keypoint_no, ts_ms,
           CAST(descriptor AS DOUBLE[]) AS descriptor
    FROM video_keypoints
),
frames AS (
    SELECT video_id, frame_no, ts_ms, row_number() OVER (PARTITION BY video_id ORDER BY frame_no) - 1 AS idx
    FROM (SELECT video_id, frame_no, min(ts_ms) AS ts_ms FROM kp GROUP BY video_id, frame_no)
),
pairs AS (
    SELECT a.video_id, CAST(a.idx AS INTEGER) AS pair_no, a.frame_no, b.frame_no AS next_frame_no,
           b.ts_ms AS next_ts_ms
    FROM frames a JOIN frames b ON a.video_id = b.video_id AND b.idx = a.idx + 1
),
dist AS (
    SELECT p.video_id, p.pair_no, q.keypoint_no, list_distance(q.descriptor, r.descriptor) AS d
    FROM pairs p
    JOIN kp q ON q.video_id = p.video_id AND q.frame_no = p.frame_no
    JOIN kp r ON r.video_id = p.video_id AND r.frame_no = p.next_frame_no
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY video_id, pair_no, keypoint_no ORDER BY d) AS rk FROM dist
),
best AS (
    SELECT video_id, pair_no, keypoint_no, max(d) FILTER (WHERE rk = 1) AS d1,
           max(d) FILTER (WHERE rk = 2) AS d2
    FROM ranked WHERE rk <= 2 GROUP BY video_id, pair_no, keypoint_no
),
matches AS (
    SELECT p.video_id, p.pair_no, p.frame_no, p.next_frame_no, p.next_ts_ms,
           count(*) FILTER (WHERE b.d1 < 0.5 * b.d2) AS matches
    FROM pairs p LEFT JOIN best b ON b.video_id = p.video_id AND b.pair_no = p.pair_no
    GROUP BY p.video_id, p.pair_no, p.frame_no, p.next_frame_no, p.next_ts_ms
)
"""

ADJACENT_FRAME_MATCHES_SQL = MATCHES_SQL + """
SELECT video_id, pair_no, frame_no, next_frame_no, matches FROM matches
"""

VIDEO_KEYFRAMES_SQL = MATCHES_SQL + """
SELECT video_id, frame_no, pair_no, ratio, ts_ms FROM (
    SELECT m.video_id, m.next_frame_no AS frame_no, m.pair_no,
           CASE WHEN x.m > 0 THEN m.matches / x.m END AS ratio, m.next_ts_ms AS ts_ms
    FROM matches m JOIN (SELECT video_id, max(matches) AS m FROM matches GROUP BY video_id) x
         ON x.video_id = m.video_id
) WHERE pair_no = 0 OR ratio < 0.01
"""

KEYFRAME_TAG_SUMMARY_SQL = """
WITH RECURSIVE t AS (
    SELECT DISTINCT ON (video_id, frame_no, rank) video_id, frame_no, rank, lower(trim(tag)) AS tag
    FROM frame_tags
),
f AS (
    SELECT video_id, frame_no, list(tag ORDER BY rank) AS tags
    FROM t WHERE tag IS NOT NULL GROUP BY video_id, frame_no
),
s AS (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY frame_no) AS seq FROM f),
walk AS (
    SELECT video_id, seq, frame_no, tags[1] AS tag, [tags[1]] AS taken FROM s WHERE seq = 1
    UNION ALL
    SELECT s.video_id, s.seq, s.frame_no,
           CASE WHEN list_contains(w.taken, s.tags[1]) THEN s.tags[2] ELSE s.tags[1] END,
           CASE WHEN (CASE WHEN list_contains(w.taken, s.tags[1]) THEN s.tags[2] ELSE s.tags[1] END) IS NULL
                THEN w.taken
                ELSE list_append(w.taken, CASE WHEN list_contains(w.taken, s.tags[1]) THEN s.tags[2]
                                               ELSE s.tags[1] END) END
    FROM walk w JOIN s ON s.video_id = w.video_id AND s.seq = w.seq + 1
)
SELECT video_id, frame_no, CAST(seq AS INTEGER) AS seq, tag FROM walk
"""
