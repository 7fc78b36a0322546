"""Video operators: frame-to-frame descriptor matching, a geometric check of the
matches, keyframes, tag summary.

Matching counts, for each keypoint of frame i, whether its nearest keypoint
in the next present frame is clearly closer than the second nearest
(d1 < ratio * d2, Lowe's ratio test).  The work for one frame pair is split
into blocks of at most ``block`` keypoints on each side; every (pair, query
block, next-frame block) is one cogroup scored with a NumPy distance matrix
that returns the two best distances per query keypoint, and a second,
per-keypoint aggregation merges the blocks.  So a frame with very many
keypoints is spread over many tasks and no row per keypoint pair is written.

The geometric check looks for the affine movement that explains most matches of
a frame pair.  Maps are drawn from three matches each: from all triples of a
small set, from random ones of a larger set, of which only a bounded sample of
matches reaches a task.  The chosen map is then held against all matches.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordinals import row_numbers
from tessera.session import checkpointed

BLOCK = 4096
#: Greatest distance, in pixels, between a moved keypoint and its match.
TOLERANCE = 5.0
#: Matches of a frame pair that maps are fitted on; up to ``ALL_TRIPLES`` of them, every triple is tried.
FIT_MATCHES, ALL_TRIPLES = 1000, 60
MAX_TRIPLES, TRIPLE_CHUNK = 20_000, 1024
_PAIR_KEYS = ["video_id", "pair_no", "qc", "rc"]
_BEST_TWO = pa.schema([("video_id", pa.int64()), ("pair_no", pa.int32()), ("keypoint_no", pa.int32()),
                       *((name, pa.float64()) for name in ("x", "y", "d1", "d2", "next_x", "next_y"))])


def unique_keypoints(keypoints: DataFrame) -> DataFrame:
    """One row per (video_id, frame_no, keypoint_no); re-written frames are copies."""
    return keypoints.dropDuplicates(["video_id", "frame_no", "keypoint_no"])


def keypoints_by_frame(keypoints: DataFrame) -> DataFrame:
    """The unique keypoints, dealt by frame.  A join with a list of frames finds
    them in place and doesn't move the descriptors again when the list is too
    long to broadcast."""
    return unique_keypoints(keypoints.repartition("video_id", "frame_no"))


def frame_pairs(keypoints: DataFrame) -> DataFrame:
    """Pair i of a video: its i-th present frame and the next present one,
    with the keypoint count of both frames."""
    counts = keypoints.groupBy("video_id", "frame_no").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts_ms").alias("ts_ms"))
    numbered = row_numbers(counts, ["frame_no"], groups=["video_id"], name="idx")
    a = numbered.select("video_id", "idx", "frame_no", F.col("n").alias("nq"))
    b = numbered.select("video_id", (F.col("idx") - 1).alias("idx"),
                        F.col("frame_no").alias("next_frame_no"), F.col("n").alias("nr"),
                        F.col("ts_ms").alias("next_ts_ms"))
    return a.join(b, ["video_id", "idx"]).select(
        "video_id", F.col("idx").cast("int").alias("pair_no"), "frame_no", "next_frame_no",
        "nq", "nr", "next_ts_ms")


def _best_two(q: pa.Table, r: pa.Table) -> pa.Table:
    """Distances to the two nearest keypoints of ``r`` and the place of the nearest.
    Arrow in and out: most frame pairs are so small that making data frames of
    them would take longer than the search."""
    best = {name: q[name].to_numpy() for name in ("video_id", "pair_no", "keypoint_no", "x", "y")}
    if len(q) == 0 or len(r) == 0:
        far, nowhere = np.full(len(q), np.inf), np.full(len(q), np.nan)
        best |= {"d1": far, "d2": far, "next_x": nowhere, "next_y": nowhere}
    else:
        x, y = (np.stack(t["descriptor"].to_numpy()).astype(np.float64) for t in (q, r))
        sq = (x * x).sum(1)[:, None] - 2.0 * (x @ y.T) + (y * y).sum(1)[None, :]
        dist = np.sqrt(np.maximum(sq, 0.0))
        nearest = dist.argmin(axis=1)
        best |= {"d1": dist.min(axis=1),
                 "d2": np.partition(dist, 1, axis=1)[:, 1] if len(r) > 1 else np.full(len(q), np.inf),
                 "next_x": r["x"].to_numpy()[nearest], "next_y": r["y"].to_numpy()[nearest]}
    # A distance that is not a number becomes null.
    return pa.table([pa.array(best[f.name], f.type, from_pandas=True) for f in _BEST_TWO], schema=_BEST_TWO)


def keypoint_matches(keypoints: DataFrame, ratio: float, block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """(pairs, matches): the frame pairs, and one row per matching keypoint of
    a pair's first frame with its place (``x``, ``y``) and that of the keypoint
    it matches (``next_x``, ``next_y``)."""
    kp = keypoints_by_frame(keypoints).select("video_id", "frame_no", "keypoint_no", "x", "y", "descriptor")
    pairs = frame_pairs(unique_keypoints(keypoints)).withColumn(
        "nqc", F.greatest(F.lit(1), F.ceil(F.col("nq") / block)).cast("int")).withColumn(
        "nrc", F.greatest(F.lit(1), F.ceil(F.col("nr") / block)).cast("int"))
    pairs = checkpointed(pairs)
    plan = pairs.select("video_id", "pair_no", "frame_no", "next_frame_no", "nqc", "nrc")
    columns = [*_PAIR_KEYS, "keypoint_no", "x", "y", "descriptor"]
    q = (kp.join(plan.drop("next_frame_no"), ["video_id", "frame_no"])
         .withColumn("qc", F.pmod("keypoint_no", "nqc"))
         .withColumn("rc", F.explode(F.sequence(F.lit(0), F.col("nrc") - 1)))
         .select(*[F.col(c).alias(c) for c in columns]))
    r = (kp.join(plan.drop("frame_no").withColumnRenamed("next_frame_no", "frame_no"),
                 ["video_id", "frame_no"])
         .withColumn("rc", F.pmod("keypoint_no", "nrc"))
         .withColumn("qc", F.explode(F.sequence(F.lit(0), F.col("nqc") - 1)))
         .select(*[F.col(c).alias(c) for c in columns]))
    best = q.groupBy(*_PAIR_KEYS).cogroup(r.groupBy(*_PAIR_KEYS)).applyInArrow(
        _best_two, "video_id long, pair_no int, keypoint_no int, x double, y double, "
                   "d1 double, d2 double, next_x double, next_y double")
    merged = best.groupBy("video_id", "pair_no", "keypoint_no").agg(
        F.min("x").alias("x"), F.min("y").alias("y"), F.min(F.struct("d1", "next_x", "next_y")).alias("near"),
        F.element_at(F.array_sort(F.flatten(F.collect_list(F.array("d1", "d2")))), 2).alias("d2"))
    matches = merged.filter((F.col("near.d1") < F.lit(ratio) * F.col("d2")) & (F.col("d2") < float("inf")))
    return pairs, matches.select("video_id", "pair_no", "keypoint_no", "x", "y", "near.next_x", "near.next_y")


def match_adjacent_frames(keypoints: DataFrame, ratio: float, block: int = BLOCK) -> DataFrame:
    """Matches between each frame and the next present frame, zeros included."""
    pairs, matches = keypoint_matches(keypoints, ratio, block)
    counts = matches.groupBy("video_id", "pair_no").agg(F.count(F.lit(1)).alias("matches"))
    return pairs.join(counts, ["video_id", "pair_no"], "left").select(
        "video_id", "pair_no", "frame_no", "next_frame_no",
        F.coalesce("matches", F.lit(0)).cast("long").alias("matches"), "next_ts_ms")


def _triples(n: int, draw: np.random.Generator):
    """Chunks of triples of 0..n-1: all of them, or random ones for large n."""
    if n <= ALL_TRIPLES:
        i, j, k = (x.ravel() for x in np.indices((n, n, n), dtype=np.int16))
        every = np.stack([i, j, k], axis=1)[(i < j) & (j < k)].astype(np.int64)
        yield from (every[at:at + TRIPLE_CHUNK] for at in range(0, len(every), TRIPLE_CHUNK))
    else:
        for _ in range(0, MAX_TRIPLES, TRIPLE_CHUNK):
            yield draw.integers(0, n, (TRIPLE_CHUNK, 3))


def fit_movement(start: np.ndarray, end: np.ndarray, tolerance: float = TOLERANCE) -> np.ndarray | None:
    """The affine map (2 x 3) that takes most of the ``start`` points to within
    ``tolerance`` of their ``end`` points; None if no three of them define one.

    Random search ends once about thirty triples of fitting matches must have
    been among those tried."""
    n, best, most, tried = len(start), None, 0, 0
    full = np.hstack([start, np.ones((n, 1))])
    # Equal points give equal maps on every run.
    for triple in _triples(n, np.random.default_rng(n)):
        corners = full[triple]
        size = np.linalg.det(corners)
        usable = np.abs(size) > 1e-6
        tried += len(triple)
        if usable.any():
            maps = np.linalg.solve(corners[usable], end[triple[usable]]).transpose(0, 2, 1)
            moved = np.einsum("tij,nj->tni", maps, full)
            fits = (((moved - end) ** 2).sum(axis=2) <= tolerance ** 2).sum(axis=1)
            if fits.max() > most:
                best, most = maps[fits.argmax()], fits.max()
        if n > ALL_TRIPLES and tried * (most / n) ** 3 > 30:
            break
    for _ in range(3 if most > 3 else 0):
        held = ((full @ best.T - end) ** 2).sum(axis=1) <= tolerance ** 2
        again = np.linalg.lstsq(full[held], end[held], rcond=None)[0].T
        fits = (((full @ again.T - end) ** 2).sum(axis=1) <= tolerance ** 2).sum()
        if fits <= most:
            break
        best, most = again, fits
    return best


def check_movement(pairs: DataFrame, matches: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``pairs`` with ``matches``, ``transform`` ([a, b, c, d, e, f] for
    x' = ax + by + c, y' = dx + ey + f) and ``n_consistent``, the matches that it
    takes to within ``tolerance``.  A map that fits fewer than four matches
    proves nothing: then the count is 0 and the map null."""
    keys = ["video_id", "pair_no"]
    matches = checkpointed(matches)
    counts = matches.groupBy(*keys).agg(F.count(F.lit(1)).alias("matches"))
    # Frame pairs with more matches keep an even share of them.
    share = F.pmod(F.xxhash64("keypoint_no"), F.lit(1 << 20)) * F.col("matches") < F.lit(FIT_MATCHES * (1 << 20))
    sample = matches.join(counts.filter("matches > 3"), keys).filter(share)

    def fit(key, rows):
        rows = rows.sort_values(["x", "y", "next_x", "next_y"])
        found = fit_movement(rows[["x", "y"]].to_numpy(), rows[["next_x", "next_y"]].to_numpy(), tolerance)
        return pd.DataFrame({"video_id": [key[0]], "pair_no": [key[1]], "transform": [None if found is None else found.ravel()]})

    maps = checkpointed(sample.groupBy(*keys).applyInPandas(fit, "video_id long, pair_no int, transform array<double>"))
    t = F.col("transform")
    off = [t[i] * F.col("x") + t[i + 1] * F.col("y") + t[i + 2] - F.col(end) for i, end in ((0, "next_x"), (3, "next_y"))]
    fits = matches.join(maps, keys).filter(off[0] * off[0] + off[1] * off[1] <= tolerance ** 2)
    held = fits.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_consistent")).filter("n_consistent > 3").join(maps, keys)
    return pairs.join(counts, keys, "left").join(held, keys, "left").select(
        *keys, "frame_no", "next_frame_no", F.coalesce("matches", F.lit(0)).cast("long").alias("matches"),
        F.coalesce("n_consistent", F.lit(0)).cast("long").alias("n_consistent"), "transform", "next_ts_ms")


def select_keyframes(matches: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Pair i keeps its next frame when i = 0 or matches / max(matches) <
    threshold; with a maximum of 0 only pair 0 is kept.  The per-video
    maximum is a grouped aggregate joined back, not a window."""
    peak = matches.groupBy("video_id").agg(F.max("matches").alias("m"))
    r = F.try_divide(F.col("matches").cast("double"), F.col("m").cast("double"))
    scored = matches.join(peak, "video_id").withColumn(
        "ratio", F.when(F.col("m") > 0, r))
    keep = (F.col("pair_no") == 0) | (F.col("ratio") < F.lit(threshold))
    return scored.filter(keep).select(
        "video_id", F.col("next_frame_no").alias("frame_no"), "pair_no", "ratio",
        F.col("next_ts_ms").alias("ts_ms"))


def summarize_tags(tags: DataFrame) -> DataFrame:
    """One tag per keyframe: the frame's top tag unless already taken, else
    its second.  The walk is serial inside a video and parallel across
    videos; frames stream by in order and only the taken tags are held."""
    clean = (tags.dropDuplicates(["video_id", "frame_no", "rank"])
             .withColumn("tag", F.lower(F.trim("tag")))
             .filter(F.col("tag").isNotNull()))
    return _walk_tags(_first_two_tags(clean))


def summarize_keyframes(keyframes: DataFrame, tags: DataFrame) -> DataFrame:
    """``keyframes`` with one ``tag`` each, chosen as in ``summarize_tags`` among
    the keyframes only.  Keyframes without tags keep a null one."""
    clean = tags.select("video_id", "frame_no", "rank", F.lower(F.trim("tag")).alias("tag")).filter(
        "tag IS NOT NULL").distinct()
    keys = ["video_id", "frame_no"]
    per_frame = keyframes.select(*keys).join(_first_two_tags(clean), keys, "left")
    return keyframes.join(_walk_tags(per_frame).drop("seq"), keys)


def _first_two_tags(tags: DataFrame) -> DataFrame:
    per_frame = tags.groupBy("video_id", "frame_no").agg(
        F.slice(F.sort_array(F.collect_list(F.struct("rank", "tag"))), 1, 2).alias("t"))
    return per_frame.select(
        "video_id", "frame_no", F.element_at("t", 1)["tag"].alias("top"),
        F.try_element_at("t", F.lit(2))["tag"].alias("second"))


def _walk_tags(per_frame: DataFrame) -> DataFrame:
    ordered = per_frame.repartition("video_id").sortWithinPartitions("video_id", "frame_no")

    def walk(batches):
        current, taken, seq = None, set(), 0
        for frames in batches:
            tags, numbers = [], []
            for video, top, second in zip(frames["video_id"], frames["top"], frames["second"]):
                if video != current:
                    current, taken, seq = video, set(), 0
                tag = second if top in taken else top
                taken.add(tag)
                seq += 1
                tags.append(tag)
                numbers.append(seq)
            yield frames[["video_id", "frame_no"]].assign(seq=numbers, tag=tags)

    return ordered.mapInPandas(walk, "video_id long, frame_no int, seq int, tag string")
