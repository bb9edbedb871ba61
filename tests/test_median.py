"""Medians against a brute-force sort, with ties, outliers, nulls and NaN."""

import math
import random

import pytest
from pyspark.sql.types import DoubleType, StructField, StructType

from tradelake.operators.median import lower_medians


def by_sorting(values):
    clean = sorted(v for v in values if v is not None and not math.isnan(v))
    return clean[(len(clean) + 1) // 2 - 1] if clean else None


def frame(spark, cols):
    rows = list(zip(*cols.values()))
    return spark.createDataFrame(rows, StructType([StructField(c, DoubleType()) for c in cols]))


@pytest.mark.parametrize("seed", [1, 2])
def test_median_matches_sort(spark, seed):
    # Made-up columns of every kind that could mislead the buckets.
    rnd = random.Random(seed)
    n = 5000 + seed
    cols = {
        "wide": [rnd.uniform(-1e6, 1e6) for _ in range(n)],
        "ties": [float(rnd.randint(0, 20)) for _ in range(n)],
        "gaps": [rnd.choice([None, float("nan"), rnd.gauss(0, 1)]) for _ in range(n)],
        "close": [1.0 + rnd.randint(0, 3000) * 2.0**-52 for _ in range(n)],
        "outliers": [rnd.choice([1e308, -1e308, 5e-324, rnd.random(), math.inf, -math.inf]) for _ in range(n)],
        "negative": [-rnd.lognormvariate(10, 2) for _ in range(n)],
        "infinite": [math.inf] * n,
        "empty": [None] * n,
    }
    got = lower_medians(frame(spark, cols).repartition(7), list(cols))
    assert got == {c: by_sorting(values) for c, values in cols.items()}


def test_median_of_few_values_and_even_counts(spark):
    cols = {"one": [3.0] * 1000, "even": [1.0, 2.0, 3.0, 4.0] * 250, "two": [1.0, 2.0] * 500, "zero": [-1.0, 0.0] * 499 + [0.0, 0.0]}
    assert lower_medians(frame(spark, cols), list(cols)) == {"one": 3.0, "even": 2.0, "two": 1.0, "zero": 0.0}


def test_median_without_rows(spark):
    assert lower_medians(frame(spark, {"v": [1.0]}).limit(0), ["v"]) == {"v": None}
