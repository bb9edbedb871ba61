"""Laws that hold for any raw table, checked on generated tables."""

import math
from collections import Counter

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tradelake.operators import clean, dashboard, gold, quality
from tradelake.schema import RAW_SCHEMA

# Made-up values mixing the defects silver repairs: padding, case, nulls,
# NaN, negative values, unit suffixes and unparsable quantities.
COUNTRIES = st.sampled_from([None, "India", "  INDIA ", "india", "USA", "", "   ", "Côte Ambrine", "\tTab"])
CATEGORIES = st.sampled_from([None, "Fuels", " Fuels ", "fuels", "Seafood", "Plastics"])
YEARS = st.sampled_from([None, 2018, 2020, 2024, 2030])
VALUES = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([-250.5, 0.0, 12.25, 99.99, 1e6]))
QUANTITIES = st.sampled_from([None, "5", " 7 ", "8 units", "9units", "1,000", "N/A", "2e2", "-3"])
GROWTH = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([-1.5, 0.0, 2.5, 3.0]))

ROW = st.tuples(
    st.sampled_from(["r1", "r2", "r3"]), COUNTRIES, YEARS, CATEGORIES, VALUES, QUANTITIES, GROWTH,
    st.sampled_from([None, "North", "South"]), st.sampled_from([None, "Firm A", "Firm B"]),
)
TABLES = st.lists(ROW, min_size=0, max_size=30).flatmap(
    lambda rows: st.lists(st.sampled_from(rows), max_size=5).map(lambda extra: rows + extra) if rows else st.just(rows)
)


def key(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck), phases=[Phase.generate], derandomize=True)
@given(TABLES)
def test_layer_laws(spark, rows):
    raw = spark.createDataFrame(rows, RAW_SCHEMA).repartition(3)
    distinct = len(Counter(key(r) for r in rows))
    assert quality.duplicate_count(raw).first()[0] == len(rows) - distinct
    silver = clean.clean_silver(raw)
    silver_rows = silver.collect()
    assert len(silver_rows) == distinct
    g = gold.gold_summary(silver)
    gold_rows = g.collect()
    assert sum(r["transaction_count"] for r in gold_rows) == distinct
    values = [r["export_value_usd"] for r in silver_rows if r["export_value_usd"] is not None]
    if values:
        total = round(math.fsum(values), 2)
        for chart in (dashboard.value_by_country(g), dashboard.value_by_category_country(g), dashboard.value_by_year(g)):
            got = round(math.fsum(r["total_export_value"] for r in chart.collect() if r["total_export_value"] is not None), 2)
            assert got == total or (math.isnan(got) and math.isnan(total))
    for r in silver_rows:
        assert r["country"] is not None and r["product_category"] is not None
        assert not (r["export_value_usd"] is not None and r["export_value_usd"] < 0)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck), phases=[Phase.generate], derandomize=True)
@given(TABLES)
def test_mode_does_not_depend_on_partitioning(spark, rows):
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    modes = {clean.mode_value(raw.repartition(n)) for n in (1, 4)}
    assert len(modes) == 1
    counts = Counter(r[3] for r in rows if r[3] is not None)
    if counts:
        best = max(counts.values())
        assert modes == {min(v for v, c in counts.items() if c == best)}
    else:
        assert modes == {"Unknown"}
