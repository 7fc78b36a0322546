import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.plans import vectors as V
from tests.oracle import assert_same, duck

CASES = [
    (V.parse_labeled_vectors, V.PARSE_LABELED_VECTORS_SQL),
    (V.parse_dense_vectors, V.PARSE_DENSE_VECTORS_SQL),
    (V.parse_numeric_table, V.PARSE_NUMERIC_TABLE_SQL),
    (V.standardize_features, V.STANDARDIZE_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, where, job, sql):
    tables = request.getfixturevalue(where)
    assert_same(job(spark, tables), tables, sql)


def test_labeled_vector_with_trailing_space(spark):
    from tessera.sources.vectors import parse_labeled_vectors
    lines = spark.createDataFrame(
        [("histograms/a", 1, "2,0.25 0.75 "), ("histograms/a", 2, "  "),
         ("histograms/a", 3, "1,0.5 x"), ("histograms/a", 4, "NA,1 2"),
         ("histograms/a", 5, "3,1e-3\r")],
        "path string, line_no long, line string")
    rows, bad = parse_labeled_vectors(lines, "histograms/")
    got = {r["line_no"]: (r["label"], r["features"]) for r in rows.collect()}
    assert got == {1: (2.0, [0.25, 0.75]), 5: (3.0, [0.001])}
    assert sorted(r["line_no"] for r in bad.collect()) == [3, 4]


def test_regression_matches_least_squares(spark, sf001):
    out = V.regression_points_fit(spark, sf001).first()
    rows = V._labeled(V._lines(spark, sf001), "points/regression-")[0]
    rows = V.M.modal_width(rows).collect()
    x = np.array([r["features"] for r in rows])
    y = np.array([r["label"] for r in rows])
    w, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert np.allclose(out["weights"], w, rtol=1e-6, atol=1e-9)
    assert out["n_rows"] == len(rows)
    assert out["mse"] == pytest.approx(float(np.mean((y - x @ w) ** 2)), rel=1e-6)


def test_standardized_regression_reaches_least_squares(spark, sf001):
    res = {r["split"]: r for r in V.standardized_regression(spark, sf001).collect()}
    assert set(res) == {"training", "test"}
    assert res["training"]["n_rows"] > res["test"]["n_rows"] > 0
    model, train, _, cached = V._standardized_fit(spark, sf001)
    rows = train.select("features", "label").collect()
    x = np.array([[1.0, *r["features"]] for r in rows])
    y = np.array([r["label"] for r in rows])
    w, *_ = np.linalg.lstsq(x, y, rcond=None)
    best = float(np.mean((y - x @ w) ** 2))
    got = V.M.mean_squared_error(model.transform(train)).first()["mse"]
    assert got == pytest.approx(best, rel=1e-6)
    cached.unpersist()


# The 30 histogram lines at sf0.01 are too few for a single depth-5 tree to
# clear 0.8 on every random holdout, so the tree floor is checked at sf0.1.
@pytest.mark.parametrize("job,floor,where", [
    (V.decision_tree_classifier, 0.8, "sf01"), (V.random_forest_classifier, 0.7, "sf001"),
    (V.softmax_classifier, 0.8, "sf001"), (V.neural_classifier, 0.8, "sf001")])
def test_classifier_accuracy_floor(spark, request, job, floor, where):
    pred = job(spark, request.getfixturevalue(where))
    acc = pred.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert acc >= floor


def test_kmeans_laws(spark, sf001):
    rows = V.kmeans_points_fit(spark, sf001).collect()
    pts = V._dense(V._lines(spark, sf001), "points/kmeans-", " ")[0]
    feats = {(r["path"], r["line_no"]): np.array(r["features"]) for r in pts.collect()}
    by_cluster = {}
    for r in rows:
        by_cluster.setdefault(r["cluster"], []).append(r)
    assert len(by_cluster) <= 2
    centers = {c: np.array(v[0]["center"]) for c, v in by_cluster.items()}
    for c, members in by_cluster.items():
        mean = np.mean([feats[(m["path"], m["line_no"])] for m in members], axis=0)
        assert np.allclose(mean, centers[c], atol=1e-6)
    for r in rows:
        p = feats[(r["path"], r["line_no"])]
        d = {c: np.linalg.norm(p - v) for c, v in centers.items()}
        assert d[r["cluster"]] <= min(d.values()) + 1e-6


def test_training_curve_falls(spark, sf001):
    curve = V.training_curve(spark, sf001).orderBy("iteration").collect()
    assert [r["iteration"] for r in curve] == list(range(len(curve)))
    assert curve[-1]["loss"] <= curve[0]["loss"]


def test_model_batch_scoring_reload(spark, sf001):
    scored = V.model_batch_scoring(spark, sf001)
    n = V.histogram_rows(spark, sf001).count()
    assert scored.count() == n
    assert scored.filter("label_name IS NULL").count() == 0


def test_group_votes_sum_to_100(spark, sf001):
    votes = V.group_vote_classifier(spark, sf001)
    sums = votes.groupBy("group").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r["s"] - 100.0) < 1e-9 for r in sums)
    assert votes.groupBy("group").agg(F.countDistinct("winner").alias("w")).filter("w > 1").count() == 0


def test_sql_views_exist(sf001):
    con = duck(sf001)
    assert con.execute("SELECT count(*) FROM vector_lines").fetchall()[0][0] > 0


def test_forest_prefix_votes_match_spark_forest(spark, sf001):
    from pyspark.ml.classification import RandomForestClassifier
    data = V.M.with_vectors(V.histogram_rows(spark, sf001))
    rf = RandomForestClassifier(featuresCol="fv", labelCol="label", numTrees=6, maxDepth=4, seed=3).fit(data)
    accs = V.M._prefix_accuracies(rf, data, [6])
    direct = V.M.accuracy(V.M.predictions(rf, data, ["label"]))
    assert accs[6] == pytest.approx(direct)


def test_forest_grid_has_one_chosen_first_best(spark, sf001):
    grid = V.forest_grid_tuning(spark, sf001).collect()
    assert len(grid) == 224
    chosen = [r for r in grid if r["chosen"]]
    assert len(chosen) == 1
    best = max(r["accuracy"] for r in grid)
    assert chosen[0]["accuracy"] == best
    order = V.M.forest_grid()
    first = next(i for i, p in enumerate(order)
                 if [r for r in grid if (r["num_trees"], r["feature_subset"], r["impurity"], r["max_depth"])
                     == (p["num_trees"], p["feature_subset"], p["impurity"], p["max_depth"])][0]["accuracy"] == best)
    p = order[first]
    assert (chosen[0]["num_trees"], chosen[0]["max_depth"]) == (p["num_trees"], p["max_depth"])
