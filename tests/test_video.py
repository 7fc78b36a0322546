import itertools

import numpy as np
import pytest

from tessera.operators import video as V
from tessera.plans import video as P
from tests.oracle import assert_same

CASES = [
    (P.adjacent_frame_matches, P.ADJACENT_FRAME_MATCHES_SQL),
    (P.video_keyframes, P.VIDEO_KEYFRAMES_SQL),
    (P.keyframe_tag_summary, P.KEYFRAME_TAG_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, where, job, sql):
    tables = request.getfixturevalue(where)
    assert_same(job(spark, tables), tables, sql)


def _matches(spark, counts):
    rows = [(1, i, i, i + 1, c, 1000 * (i + 1)) for i, c in enumerate(counts)]
    return spark.createDataFrame(
        rows, "video_id long, pair_no int, frame_no int, next_frame_no int, matches long, next_ts_ms long")


def test_keyframes_hand_worked(spark):
    got = sorted(r["frame_no"] for r in V.select_keyframes(_matches(spark, [200, 1, 2, 150])).collect())
    assert got == [1, 2]
    assert [r["frame_no"] for r in V.select_keyframes(_matches(spark, [0, 0])).collect()] == [1]
    edge = V.select_keyframes(_matches(spark, [100, 1, 50])).collect()
    assert sorted(r["frame_no"] for r in edge) == [1]


def test_tag_walk_hand_worked(spark):
    rows = []
    for f, (a, b) in enumerate([("a", "b"), ("a", "b"), ("b", "c"), ("a", "b")]):
        rows += [(1, f, 1, a, 0.9), (1, f, 2, b, 0.8)]
    tags = spark.createDataFrame(rows, "video_id long, frame_no int, rank int, tag string, score double")
    got = [r["tag"] for r in V.summarize_tags(tags).orderBy("seq").collect()]
    assert got == ["a", "b", "c", "b"]


def test_blocks_give_same_matches(spark):
    rng = np.random.default_rng(5)
    rows = []
    for f in range(4):
        base = rng.integers(0, 255, size=(30, 8)) if f % 2 == 0 else base
        for k in range(30):
            noise = rng.integers(0, 3, size=8)
            rows.append((1, f, k, f * 40, float(k), 0.0, [float(v) for v in base[k] + noise]))
    kp = spark.createDataFrame(rows, "video_id long, frame_no int, keypoint_no int, ts_ms long, "
                                     "x float, y float, descriptor array<float>")
    whole = {r["pair_no"]: r["matches"] for r in V.match_adjacent_frames(kp, 0.5).collect()}
    blocked = {r["pair_no"]: r["matches"] for r in V.match_adjacent_frames(kp, 0.5, block=7).collect()}
    assert whole == blocked
    assert whole[0] > whole[1]


KEYPOINTS = "video_id long, frame_no int, keypoint_no int, ts_ms long, x float, y float, descriptor array<float>"


def test_long_frame_lists_move_keypoints_no_more_often(spark):
    kp = spark.createDataFrame([(1, f, 0, f, 0.0, 0.0, [1.0]) for f in range(3)], KEYPOINTS)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        _, matches = V.keypoint_matches(kp, 0.5)
        plan = matches._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # On each side the keypoints, the frame list and the blocks; then the merged distances.
    assert plan.count("Exchange ") == 7


def test_a_video_is_exported_in_one_file(spark, tmp_path):
    rows = [(v, f, k, f, 0.0, 0.0, [float(f * k), 1.0]) for v in (1, 2, 3) for f in range(12) for k in range(3)]
    keys = [(v, f, f, 0.5) for v in (1, 2, 3) for f in range(12)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        P._export_keyframes(spark.createDataFrame(rows, KEYPOINTS), spark.createDataFrame(
            keys, "video_id long, frame_no int, pair_no int, ratio double"), str(tmp_path / "keyframes"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list(tmp_path.glob("keyframes/video_id=*/*.parquet"))) == 3
    assert spark.read.parquet(str(tmp_path / "keyframes")).count() == len(rows)


def test_unknown_and_missing_values_match_nothing(spark):
    near, far, unknown = [1.0, 1.0], [90.0, 90.0], [float("nan"), 1.0]
    frames = [[near, far], [near, far], [near, far, unknown], [near], [near, far], [near, far]]
    rows = [(1, f, k, f, float(k), 0.0, d) for f, found in enumerate(frames) for k, d in enumerate(found)]
    kp = spark.createDataFrame(rows + rows[:5], KEYPOINTS)
    got = {r["pair_no"]: r["matches"] for r in V.match_adjacent_frames(kp, 0.5).collect()}
    assert got == {0: 2, 1: 0, 2: 0, 3: 1, 4: 2}


def most_explained(start, end):
    """The most matches that a map through three of them fits, triple by triple."""
    full, most = np.hstack([start, np.ones((len(start), 1))]), 0
    for triple in itertools.combinations(range(len(start)), 3):
        corners = full[list(triple)]
        if abs(np.linalg.det(corners)) > 1e-6:
            off = full @ np.linalg.solve(corners, end[list(triple)]) - end
            most = max(most, int((np.hypot(*off.T) <= 5).sum()))
    return most


def made_up_matches(seed, n, wrong):
    """Points moved by a random affine map with a little noise; the last ``wrong`` ones land anywhere."""
    draw = np.random.default_rng(seed)
    start = draw.uniform(0, 640, (n, 2))
    end = start @ (np.eye(2) + draw.normal(0, 0.1, (2, 2))) + draw.uniform(-30, 30, 2) + draw.normal(0, 0.8, (n, 2))
    end[n - wrong:] = draw.uniform(0, 640, (wrong, 2))
    return start, end


@pytest.mark.parametrize("n,wrong", [(12, 3), (30, 6), (30, 24)])
def test_movement_fits_as_many_as_the_best_triple(n, wrong):
    for seed in range(5):
        start, end = made_up_matches(seed, n, wrong)
        found = V.fit_movement(start, end)
        fits = (np.hypot(*(np.hstack([start, np.ones((n, 1))]) @ found.T - end).T) <= 5).sum()
        assert fits >= most_explained(start, end)


def test_movement_is_undefined_on_a_line():
    line = np.stack([np.arange(9.0), np.arange(9.0)], axis=1)
    assert V.fit_movement(line, line) is None


def test_planted_wrong_matches_are_rejected(spark):
    rows, pairs, want = [], [], {}
    for pair, (n, wrong) in enumerate([(40, 8), (3000, 600), (3, 0), (0, 0)]):
        pairs.append((1, pair, pair, pair + 1, pair * 40))
        start, end = made_up_matches(pair, n, wrong)
        rows += [(1, pair, k, *map(float, (*start[k], *end[k]))) for k in range(n)]
        want[pair] = (n, n - wrong)
    matches = spark.createDataFrame(rows, "video_id long, pair_no int, keypoint_no int, x double, y double, "
                                          "next_x double, next_y double")
    pairs = spark.createDataFrame(pairs, "video_id long, pair_no int, frame_no int, next_frame_no int, next_ts_ms long")
    got = {r["pair_no"]: r for r in V.check_movement(pairs, matches).collect()}
    assert {k: r["matches"] for k, r in got.items()} == {k: n for k, (n, _) in want.items()}
    for pair in (0, 1):
        right = want[pair][1]
        assert right <= got[pair]["n_consistent"] <= right * 1.01 + 1
    assert [(got[p]["n_consistent"], got[p]["transform"]) for p in (2, 3)] == [(0, None)] * 2


@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_consistent_matches_on_tables(spark, request, where):
    tables = request.getfixturevalue(where)
    got = P.consistent_frame_matches(spark, tables).toPandas().set_index(["video_id", "pair_no"]).sort_index()
    plain = P.adjacent_frame_matches(spark, tables).toPandas().set_index(["video_id", "pair_no"]).sort_index()
    assert (got.matches == plain.matches).all() and (got.n_consistent <= got.matches).all()
    assert (got["transform"].isna() == (got.n_consistent == 0)).all()
    pairs, matches = V.keypoint_matches(spark.read.parquet(f"{tables}/video_keypoints.parquet"), P.RATIO)
    for key, rows in list(matches.toPandas().groupby(["video_id", "pair_no"]))[::25]:
        most = most_explained(rows[["x", "y"]].to_numpy(), rows[["next_x", "next_y"]].to_numpy())
        assert got.n_consistent[key] >= (most if most > 3 else 0)


def test_digest_gives_each_keyframe_one_tag(spark, sf001):
    digest = P.video_digest(spark, sf001).toPandas().sort_values(["video_id", "frame_no"])
    tags = spark.read.parquet(f"{sf001}/frame_tags.parquet").toPandas()
    tags = tags.assign(tag=tags.tag.str.strip().str.lower()).dropna(subset=["tag"])
    taken = set()
    for row in digest.itertuples():
        own = tags[(tags.video_id == row.video_id) & (tags.frame_no == row.frame_no)]
        own = [t for _, t in sorted(set(zip(own["rank"], own.tag)))] + [None, None]
        tag = own[1] if (row.video_id, own[0]) in taken else own[0]
        assert (row.tag if isinstance(row.tag, str) else None) == tag
        taken.add((row.video_id, tag))
    pairs = P.consistent_frame_matches(spark, sf001).toPandas()
    most = pairs.groupby("video_id").n_consistent.transform("max")
    kept = pairs[(pairs.pair_no == 0) | (pairs.n_consistent < 0.01 * most)]
    assert set(zip(kept.video_id, kept.next_frame_no)) == set(zip(digest.video_id, digest.frame_no))
