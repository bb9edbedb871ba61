"""Hand-checked results on the nine-row table."""

from tests.tiny import tiny
from tradelake.operators import clean, dashboard, gold, quality


def as_dict(rows, key, value):
    return {r[key]: r[value] for r in rows}


def test_quality_report(spark):
    report = as_dict(quality.quality_report(tiny(spark)).collect(), "metric", "value")
    assert report["total_records"] == 9
    assert report["duplicate_rows"] == 1
    assert report["negative_export_values"] == 1
    assert report["future_year_records"] == 1
    assert report["bad_quantity_format"] == 2
    assert report["null_growth_rate_pct"] == 2
    for c in ("country", "year", "product_category", "export_value_usd", "quantity"):
        assert report[f"null_{c}"] == 1
    assert report["null_record_id"] == 0
    assert len(report) == 14


def test_fill_statistics(spark):
    stats = clean.fill_statistics(clean.repair(tiny(spark)))
    assert stats.medians == {"export_value_usd": 300.0, "quantity": 30.0, "growth_rate_pct": 2.0}
    assert stats.category_mode == "Machinery"


def test_silver_and_gold(spark):
    silver = clean.clean_silver(tiny(spark))
    rows = silver.collect()
    assert len(rows) == 8
    eight = [r for r in rows if r["record_id"] == "8"][0]
    assert eight["year"] is None and eight["quantity"] == -5.0
    got = {
        (r["country"], r["year"], r["product_category"]): (r["total_export_value"], r["avg_growth_rate"], r["transaction_count"])
        for r in gold.gold_summary(silver).collect()
    }
    assert got == {
        ("Guinea-bissau", 2030, "Machinery"): (400.0, 3.0, 1),
        ("India", 2020, "Textiles"): (400.0, 3.5, 2),
        ("India", None, "Textiles"): (0.0, 2.0, 1),
        ("South Korea", 2021, "Machinery"): (300.0, 4.0, 1),
        ("Unknown", 2022, "Machinery"): (200.0, 1.0, 1),
        ("Usa", 2021, "Machinery"): (1100.0, 0.0, 2),
    }


def test_dashboard_charts(spark):
    g = gold.gold_summary(clean.clean_silver(tiny(spark)))
    assert as_dict(dashboard.value_by_country(g).collect(), "country", "total_export_value") == {
        "Guinea-bissau": 400.0, "India": 400.0, "South Korea": 300.0, "Unknown": 200.0, "Usa": 1100.0,
    }
    assert as_dict(dashboard.groups_by_year(g).collect(), "year", "row_count") == {
        2021: 2, 2020: 1, 2022: 1, 2030: 1, None: 1,
    }
    assert as_dict(dashboard.value_by_year(g).collect(), "year", "total_export_value") == {
        2020: 400.0, 2021: 1400.0, 2022: 200.0, 2030: 400.0, None: 0.0,
    }
    facet = as_dict(dashboard.country_facet(g, "country = 'India'").collect(), "country", "country_associativity")
    assert facet == {"India": 2, "Guinea-bissau": 0, "South Korea": 0, "Unknown": 0, "Usa": 0}
    year_facet = as_dict(dashboard.country_facet(g, "year = 2021").collect(), "country", "country_associativity")
    assert year_facet["India"] == 0 and year_facet["Usa"] == 1


def test_dashboard_view_agrees_with_charts(spark):
    g = gold.gold_summary(clean.clean_silver(tiny(spark)))
    for country in (None, "Usa", "Nowhere"):
        view = dashboard.dashboard_view(g, country).collect()
        f = dashboard.country_filter(g, country)
        by_chart = {}
        for r in view:
            by_chart.setdefault(r["chart"], []).append(r)
        assert sorted((r["country"], r["total_export_value"]) for r in by_chart.get("value_by_country", [])) == sorted(
            (r["country"], r["total_export_value"]) for r in dashboard.value_by_country(f).collect()
        )
        assert sorted((r["year"] or 0, r["row_count"]) for r in by_chart.get("groups_by_year", [])) == sorted(
            (r["year"] or 0, r["row_count"]) for r in dashboard.groups_by_year(f).collect()
        )
        assert sorted((r["year"] or 0, r["total_export_value"]) for r in by_chart.get("value_by_year", [])) == sorted(
            (r["year"] or 0, r["total_export_value"]) for r in dashboard.value_by_year(f).collect()
        )
        assert sorted(
            (r["product_category"], r["country"], r["total_export_value"]) for r in by_chart.get("value_by_category_country", [])
        ) == sorted(tuple(r) for r in dashboard.value_by_category_country(f).collect())


def test_dashboard_serving_matches_views(spark):
    g = gold.gold_summary(clean.clean_silver(tiny(spark)))
    served = dashboard.dashboard_serving(g).collect()
    countries = [r["country"] for r in g.select("country").distinct().collect()]
    for selection in [None] + countries:
        got = sorted(
            (r["chart"], r["country"] or "", r["year"] or 0, r["product_category"] or "", r["total_export_value"], r["row_count"])
            for r in served if r["selection"] == selection
        )
        want = sorted(
            (r["chart"], r["country"] or "", r["year"] or 0, r["product_category"] or "", r["total_export_value"], r["row_count"])
            for r in dashboard.dashboard_view(g, selection).collect()
        )
        assert got == want, selection


def test_kpis_reconcile(spark):
    silver = clean.clean_silver(tiny(spark))
    g = gold.gold_summary(silver)
    by_country = {tuple(r) for r in gold.kpi_by_country(silver).collect()}
    rolled = {tuple(r) for r in gold.country_rollup_weighted(g).collect()}
    assert by_country == rolled
    top = gold.kpi_top_exporters(silver, n=3).collect()
    assert [(r["rank"], r["country"]) for r in top] == [(1, "Usa"), (2, "Guinea-bissau"), (3, "India")]
    trend = gold.kpi_yearly_trend(silver).collect()
    assert [r["year"] for r in trend] == [None, 2020, 2021, 2022, 2030]
    firms = gold.kpi_top_exporting_firms(silver).collect()
    assert None not in [r["exporter"] for r in firms]
    assert sum(r["transaction_count"] for r in gold.kpi_by_region(silver).collect()) == 8


def test_region_shares_sum_to_one_per_year(spark):
    silver = clean.clean_silver(tiny(spark))
    rows = gold.region_share_by_year(silver).collect()
    per_year = {}
    for r in rows:
        if r["share_of_year"] is not None:
            per_year[r["year"]] = per_year.get(r["year"], 0.0) + r["share_of_year"]
    assert per_year and all(abs(v - 1.0) < 1e-12 for v in per_year.values())
    assert sum(r["transaction_count"] for r in rows) == 8


def test_layer_schemas(spark):
    from tradelake.schema import GOLD_SCHEMA, LINEAGE_SCHEMA
    from tradelake.sources.files import add_lineage

    silver = clean.clean_silver(tiny(spark))
    assert gold.gold_summary(silver).schema.simpleString() == GOLD_SCHEMA.simpleString()
    bronze = add_lineage(tiny(spark), source_file="exports_raw.csv")
    assert [f.simpleString() for f in bronze.schema.fields[-3:]] == [f.simpleString() for f in LINEAGE_SCHEMA.fields]
