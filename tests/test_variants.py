"""Typing slips, outliers and filled regions against plain Python.  All rows are made up for the tests."""

import itertools
import math

from tests.tiny import tiny
from tradelake.operators import clean
from tradelake.operators.gold import gold_summary
from tradelake.operators.names import name_typos, slip_pairs
from tradelake.operators.outliers import gold_without_suspects, mark_outliers
from tradelake.operators.regions import fill_regions
from tradelake.plans import variants
from tradelake.schema import RAW_SCHEMA
from tradelake.sources.files import layer_scan


def one_slip(a, b):
    """Whether one insertion, deletion, replacement or swap of neighbours turns a into b."""
    if len(a) != len(b):
        short, long = sorted((a, b), key=len)
        return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))
    apart = [i for i in range(len(a)) if a[i] != b[i]]
    return len(apart) == 1 or (len(apart) == 2 and apart[1] == apart[0] + 1 and a[apart[0]] == b[apart[1]] and a[apart[1]] == b[apart[0]])


def test_every_slip_is_found_once(spark):
    words = ["".join(w) for n in range(5) for w in itertools.product("ab ", repeat=n)]
    words += ["Ṣalọra Ltd", "Salọra Ltd", "Ṣalọra Ldt", "Ṣalọra  Ltd", "😀x", "x😀", "😀", "n" * 300, "n" * 301]
    got = slip_pairs(spark.createDataFrame([(w,) for w in words], "name string")).collect()
    assert len(got) == len({frozenset(r) for r in got})
    assert {frozenset(r) for r in got} == {frozenset(p) for p in itertools.combinations(words, 2) if one_slip(*p)}


def test_the_more_frequent_name_is_the_likely_one(spark):
    rows = [("Firm", 1.5), ("Firm", None), ("Frim", 2.0), ("Firms", None), (None, 9.0), ("", 1.0), ("Other", 1.0)]
    got = {tuple(r) for r in name_typos(spark.createDataFrame(rows, "exporter string, export_value_usd double")).collect()}
    assert got == {("Frim", "Firm", 1, 2, 2.0, 1.5), ("Firms", "Firm", 1, 2, None, 1.5)}
    assert name_typos(spark.createDataFrame([], "exporter string, export_value_usd double")).isEmpty()


def test_outliers_lie_beyond_the_fence_of_their_category(spark, scratch):
    values = {"A": [1.0, 2.0, 3.0, 4.0, 4.0, 4.0, 32.0, 4000.0, 0.0, None], "B": [5.0, 5.0, 5.01], "C": [0.0, None], "D": [1e9]}
    rows = [(str(i), "X", 2020, c, v, "1", 1.0, None, None) for c, vs in values.items() for i, v in enumerate(vs)]
    silver = spark.createDataFrame(rows, RAW_SCHEMA)
    expected = set()
    for c, vs in values.items():
        known = sorted(v for v in vs if v)
        if known:
            q1, q3 = (known[math.ceil(len(known) * s / 4) - 1] for s in (1, 3))
            expected |= {(c, v) for v in known if v > q3 * (q3 / q1) ** 3}
    marked = mark_outliers(silver)
    assert {(r["product_category"], r["export_value_usd"]) for r in marked.where("suspect").collect()} == expected and expected
    paths = variants.build_outlier_free_gold(silver, scratch)
    assert layer_scan(spark, paths["suspects"]).columns == silver.columns and layer_scan(spark, paths["suspects"]).count() == len(expected)
    whole = {r["product_category"]: r for r in gold_summary(silver).collect()}
    for r in layer_scan(spark, paths["gold"]).collect():
        full = whole[r["product_category"]]
        assert r["transaction_count"] + r["suspect_count"] == full["transaction_count"]
        assert (r["total_export_value"] or 0) + r["suspect_value"] == (full["total_export_value"] or 0)


def test_a_group_of_suspects_only_stays(spark):
    marked = spark.createDataFrame([("X", 2020, "A", 5.0, 1.0, True)], "country string, year int, product_category string, export_value_usd double, growth_rate_pct double, suspect boolean")
    assert [tuple(r) for r in gold_without_suspects(marked).collect()] == [("X", 2020, "A", None, None, 0, 1, 5.0)]


def test_missing_regions_come_from_the_country(spark, scratch):
    pairs = [("X", "b"), ("X", "a"), ("X", None), ("X", None), ("Y", "n"), ("Y", "n"), ("Y", "a"), ("Y", None), ("Z", None), ("Unknown", "a"), ("Unknown", None), ("", "a"), ("", None)]
    silver = spark.createDataFrame([("1", c, 2020, "A", 1.0, "1", 1.0, r, None) for c, r in pairs], RAW_SCHEMA)
    got = sorted((r["country"], r["region"] or "-", r["region_filled"]) for r in fill_regions(silver).collect())
    usual = {"X": "a", "Y": "n"}
    assert got == sorted((c, r or usual.get(c, "-"), r is None and c in usual) for c, r in pairs)
    paths = variants.build_region_enriched_silver(silver, scratch)
    again = fill_regions(layer_scan(spark, paths["silver"]).drop("region_filled"))
    assert again.where("region_filled").isEmpty()
    assert {r["region"]: r["transaction_count"] for r in layer_scan(spark, paths["kpi_by_region"]).collect()} == {"a": 6, "b": 1, "n": 3, None: 3}
    assert fill_regions(clean.clean_silver(tiny(spark))).count() == 8
