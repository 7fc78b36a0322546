import math
import random

import pytest

from tessera.operators import sketches as K
from tessera.plans import scores

SHARES = {"least": 0.0, "low": 0.05, "median": 0.5, "high": 0.95, "most": 1.0}


def test_merged_parts_equal_the_whole_and_quantiles_are_close(spark):
    draw = random.Random(3)
    rows = [(i % 3, draw.choice([0.0, 1e-300, 1e300, 1.0, draw.gauss(0, 5), -draw.expovariate(9)])) for i in range(3000)]
    odd = [(0, None), (1, float("nan")), (2, float("inf")), (None, 2.0)]
    values = spark.createDataFrame(rows + odd, "part int, x double")
    parts, whole = K.sketch(values, "x", ["part"]), K.sketch(values, "x", [])
    assert sorted(K.merge(parts, []).collect()) == sorted(whole.collect())

    found = {r["part"]: r for r in K.quantiles(parts, ["part"], SHARES).collect()}
    assert found[None]["n_values"] == 1 and found[None]["median"] == pytest.approx(2, rel=0.01)
    for part in range(3):
        exact = sorted(x for p, x in rows if p == part)
        assert found[part]["n_values"] == len(exact)
        for name, share in SHARES.items():
            assert found[part][name] == pytest.approx(exact[max(math.ceil(share * len(exact)), 1) - 1], rel=0.0101)


def test_no_values_give_no_rows(spark):
    empty = spark.createDataFrame([], "part int, x double")
    assert K.quantiles(K.sketch(empty, "x", ["part"]), ["part"], SHARES).count() == 0


def test_runs_add_up_to_the_total(spark, sf001):
    rows = {r["run_id"]: r for r in scores.run_score_quantiles(spark, sf001).collect()}
    total = rows.pop(None)
    assert rows and total["n_values"] == sum(r["n_values"] for r in rows.values())
    assert min(r["median"] for r in rows.values()) <= total["median"] <= max(r["median"] for r in rows.values())
