"""Ready-to-run jobs over a folder of input tables.

Each job takes a session and the folder holding ``trade_records.parquet``,
``drop_files.parquet`` and ``drop_lines.parquet``, and returns a DataFrame.
Jobs that store layers write under a fresh folder inside the session's shared
checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tradelake.operators import audit, clean, dashboard, gold, landing, names, quality
from tradelake.operators.median import median_frame
from tradelake.schema import DASHBOARD_TABLE, MEDIAN_COLUMNS, RAW_COLUMNS
from tradelake.session import run_folder, stage
from tradelake.sources import files, tables

# The run dates the landing audit covers: the daily runs loading the drops of 2026.
FIRST_RUN = dt.date(2026, 1, 2)
LAST_RUN = dt.date(2027, 1, 1)


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return tables.trade_records(spark, folder)


def _repaired(spark: SparkSession, folder: str) -> DataFrame:
    return clean.repair(_raw(spark, folder))


def _staged_repaired(spark: SparkSession, folder: str) -> DataFrame:
    """Repaired rows, written once for the passes that follow."""
    return stage(_repaired(spark, folder), "repaired")


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    return clean.clean_silver(_raw(spark, folder))


def _gold(spark: SparkSession, folder: str) -> DataFrame:
    return gold.gold_summary(_silver(spark, folder))


# Lineage and layers -------------------------------------------------------------


def add_lineage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with load time, the raw file's name and the bronze layer name."""
    return files.add_lineage(_raw(spark, folder), source_file="exports_raw.csv")


def layer_overwrite_roundtrip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store raw rows as a layer twice at the same path and read the layer back."""
    path = run_folder(spark, "layer") + "/raw"
    raw = _raw(spark, folder)
    files.layer_overwrite(raw, path)
    files.layer_overwrite(raw, path)
    return files.layer_scan(spark, path)


def published_table_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish gold as the dashboard table at an explicit path, replace it there, and read it by name."""
    path = run_folder(spark, "published") + "/gold"
    g = stage(_gold(spark, folder), "gold")
    files.publish_table(g, DASHBOARD_TABLE, path)
    files.publish_table(g, DASHBOARD_TABLE, path)
    return files.table_scan(spark, DASHBOARD_TABLE)


# Quality -------------------------------------------------------------------------


def null_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_profile(_raw(spark, folder), RAW_COLUMNS)


def duplicate_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_count(_raw(spark, folder))


def duplicate_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_groups(_raw(spark, folder))


def negative_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.negative_count(_raw(spark, folder))


def future_year_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.future_year_count(_raw(spark, folder))


def bad_format_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.bad_format_count(_raw(spark, folder))


def quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_report(_raw(spark, folder))


def quantity_parse_failures_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quantity_parse_failures(_raw(spark, folder))


def preview_job(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ``n`` raw rows in the order of all columns (nulls first, NaN highest)."""
    return audit.preview(_raw(spark, folder), n)


# Cleaning --------------------------------------------------------------------------


def drop_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean.drop_duplicates(_raw(spark, folder))


def parse_quantity_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean.parse_quantity(_raw(spark, folder))


def fix_negatives_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean.fix_negatives(_raw(spark, folder))


def median_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact lower medians of value, quantity and growth."""
    return median_frame(_staged_repaired(spark, folder), MEDIAN_COLUMNS)


def impute_median_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean.impute_median(_staged_repaired(spark, folder), MEDIAN_COLUMNS)


def column_mode_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean.column_mode(clean.drop_duplicates(_raw(spark, folder)))


def impute_mode_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean.impute_mode(stage(clean.drop_duplicates(_raw(spark, folder)), "distinct"))


def title_case_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean.title_case(_raw(spark, folder))


def trim_text_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean.trim_text(_raw(spark, folder))


def fill_constant_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean.fill_constant(_raw(spark, folder))


def clean_silver_exact_job(spark: SparkSession, folder: str) -> DataFrame:
    return _silver(spark, folder)


def silver_fill_statistics_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean.fill_statistics_frame(_staged_repaired(spark, folder))


def imputed_cell_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean.imputed_cell_counts(_repaired(spark, folder))


def silver_null_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_profile(_silver(spark, folder), RAW_COLUMNS)


def country_spelling_variants_job(spark: SparkSession, folder: str) -> DataFrame:
    return audit.country_spelling_variants(_raw(spark, folder))


def category_spelling_variants_job(spark: SparkSession, folder: str) -> DataFrame:
    return audit.category_spelling_variants(_raw(spark, folder))


# Gold and KPIs -----------------------------------------------------------------------


def gold_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return _gold(spark, folder)


def kpi_by_country_job(spark: SparkSession, folder: str) -> DataFrame:
    return gold.kpi_by_country(_silver(spark, folder))


def kpi_by_category_job(spark: SparkSession, folder: str) -> DataFrame:
    return gold.kpi_by_category(_silver(spark, folder))


def kpi_yearly_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return gold.kpi_yearly_trend(_silver(spark, folder))


def kpi_by_region_job(spark: SparkSession, folder: str) -> DataFrame:
    return gold.kpi_by_region(_silver(spark, folder))


def kpi_top_exporters_job(spark: SparkSession, folder: str) -> DataFrame:
    return gold.kpi_top_exporters(_silver(spark, folder))


def kpi_top_exporting_firms_job(spark: SparkSession, folder: str) -> DataFrame:
    return gold.kpi_top_exporting_firms(_silver(spark, folder))


def country_rollup_weighted_job(spark: SparkSession, folder: str) -> DataFrame:
    return gold.country_rollup_weighted(_gold(spark, folder))


def layer_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and totals across raw, silver, gold and the charts.

    One grouping of identical raw rows gives both the surplus copies and
    silver's deduplicated rows; gold is stored once and read by the four
    gold-side checks.
    """
    raw = _raw(spark, folder)
    copies = stage(quality.copy_counts(raw, RAW_COLUMNS), "copies")
    silver = clean.clean_from_copies(copies)
    return audit.layer_reconciliation(raw, silver, stage(gold.gold_summary(silver), "gold"), copies=copies)


def row_count_by_layer_job(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts at each layer boundary; counting needs silver's group keys only."""
    raw = _raw(spark, folder)
    silver = clean.clean_group_keys(raw)
    bronze = files.add_lineage(raw, source_file="exports_raw.csv")
    return audit.row_count_by_layer(raw, bronze, silver, silver.distinct())


# Dashboard ---------------------------------------------------------------------------


def value_by_country_job(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.value_by_country(_gold(spark, folder))


def groups_by_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.groups_by_year(clean.clean_group_keys(_raw(spark, folder)).distinct())


def value_by_category_country_job(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.value_by_category_country(_gold(spark, folder))


def value_by_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.value_by_year(_gold(spark, folder))


def country_facet_job(spark: SparkSession, folder: str, predicate: str | None = None) -> DataFrame:
    """Every country with its number of groups; only a predicate may need their measures."""
    groups = _gold(spark, folder) if predicate else clean.clean_group_keys(_raw(spark, folder)).distinct()
    return dashboard.country_facet(groups, predicate)


def format_usd_job(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.format_usd(dashboard.value_by_country(_gold(spark, folder)))


def country_filter_job(spark: SparkSession, folder: str, country: str | None = None) -> DataFrame:
    return dashboard.country_filter(_gold(spark, folder), country)


def dashboard_view_job(spark: SparkSession, folder: str, country: str | None = None) -> DataFrame:
    return dashboard.dashboard_view(_gold(spark, folder), country)


# Landing folder ------------------------------------------------------------------------


def batch_date_from_file_name_job(spark: SparkSession, folder: str) -> DataFrame:
    return landing.batch_dates(tables.drop_files(spark, folder))


def drop_presence_by_run_date_job(spark: SparkSession, folder: str) -> DataFrame:
    return landing.drop_presence(tables.drop_files(spark, folder), FIRST_RUN, LAST_RUN)


def drop_schema_check_job(spark: SparkSession, folder: str) -> DataFrame:
    return landing.drop_schema_check(tables.drop_files(spark, folder))


def malformed_drop_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    return landing.malformed_lines(tables.drop_lines(spark, folder), tables.drop_files(spark, folder))


def cross_file_resends_job(spark: SparkSession, folder: str) -> DataFrame:
    return landing.cross_file_resends(tables.drop_lines(spark, folder), tables.drop_files(spark, folder))


def quality_report_by_drop_job(spark: SparkSession, folder: str) -> DataFrame:
    return landing.quality_report_by_drop(tables.drop_lines(spark, folder), tables.drop_files(spark, folder))


# Stored layers ---------------------------------------------------------------------------


def gold_build_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gold from exact silver, written once and published as the dashboard table."""
    from tradelake.plans import medallion

    root = run_folder(spark, "gold-build")
    medallion.gold_build(_silver(spark, folder), medallion.Layout(root).gold)
    return medallion.published(spark)


def dashboard_serving_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish gold, then answer the four charts for no selection and every country from the table."""
    gold_build_job(spark, folder)
    return dashboard.dashboard_serving(files.table_scan(spark, DASHBOARD_TABLE))


def kpi_gold_publish_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the five KPI folders from exact silver and read them back as one table."""
    from tradelake.plans import medallion

    root = run_folder(spark, "kpi")
    paths = medallion.publish_kpis(_silver(spark, folder), root)
    return medallion.read_kpis(spark, paths)


# Further audits -------------------------------------------------------------------------


def late_drop_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival of every daily drop against its run, and the run that loads it."""
    return landing.late_drop_report(tables.drop_files(spark, folder))


def exporter_name_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exporter names that are too long or differ only by case or spacing."""
    return audit.exporter_name_audit(_raw(spark, folder))


def region_share_by_year_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each region's share of every year's export total, from exact silver."""
    return gold.region_share_by_year(_silver(spark, folder))


def restated_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """Records delivered again under the same id with other contents."""
    return audit.restated_records(_silver(spark, folder))


def export_growth_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Reported growth against the growth of each country's yearly totals."""
    return gold.growth_check(_silver(spark, folder))


def comparative_advantage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Revealed comparative advantage of every country and category."""
    return gold.comparative_advantage(_gold(spark, folder))


def country_total_concentration_job(spark: SparkSession, folder: str) -> DataFrame:
    """How few records carry each country's total."""
    return gold.total_concentration(_silver(spark, folder))


def exporter_name_typos_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exporter names that a single typing slip turns into each other."""
    return names.name_typos(_silver(spark, folder))


def outlier_free_gold_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gold without implausibly large records, which are stored apart for review."""
    from tradelake.plans import variants

    paths = variants.build_outlier_free_gold(_silver(spark, folder), run_folder(spark, "outliers"))
    return files.layer_scan(spark, paths["gold"])


def region_enriched_silver_job(spark: SparkSession, folder: str) -> DataFrame:
    """Silver with missing regions taken from the country's other records."""
    from tradelake.plans import variants

    paths = variants.build_region_enriched_silver(_silver(spark, folder), run_folder(spark, "regions"))
    return files.layer_scan(spark, paths["silver"])
