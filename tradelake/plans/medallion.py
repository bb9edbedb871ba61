"""The medallion run: raw file to bronze, silver, gold and the published dashboard table.

Each stage reads the stored output of the one before and fully replaces its
own layer, so a rerun adds no rows.  Stages report what a scheduler logs:
rows written per layer, the quality report before cleaning and the null
profile after it.  Row counts and the post-clean null profile are observed
while the layer is written, with no extra pass over the data.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.numeric import decimal_sum
from tradelake.operators.audit import stored_differences
from tradelake.operators.clean import clean_from_copies
from tradelake.operators.gold import KPI_KEYS, gold_summary, kpi_aggregate, kpi_frames, kpi_union
from tradelake.operators.quality import copy_counts, copy_measures, quality_metric_names
from tradelake.schema import BATCH_DATE, DASHBOARD_TABLE, LINEAGE_COLUMNS, RAW_SCHEMA
from tradelake.session import stage, temporary_stages
from tradelake.sources.drops import dated_batch_scan
from tradelake.sources.files import (
    DEFAULT_FORMAT,
    add_lineage,
    layer_overwrite,
    layer_scan,
    publish_table,
    table_scan,
)
from tradelake.sources.layouts import FILE, scan_by_header

log = logging.getLogger("tradelake")


def _rows():
    return F.count(F.lit(1)).alias("rows")


@dataclass
class RunReport:
    """What a run reports: rows per layer, quality before cleaning, nulls after it."""

    rows: dict = field(default_factory=dict)
    quality: dict = field(default_factory=dict)
    silver_nulls: dict = field(default_factory=dict)
    paths: dict = field(default_factory=dict)


@dataclass(frozen=True)
class Layout:
    """Where a run stores its layers: ``<root>/bronze``, ``<root>/silver``, ``<root>/gold``.

    Appended drops have a bronze folder of their own, so that a run that
    replaces bronze never touches them.
    """

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def appended(self) -> str:
        return f"{self.root}/bronze_appended"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    def kpi(self, name: str) -> str:
        return f"{self.root}/gold_kpi/{name}"


def write_bronze(bronze: DataFrame, path: str, report: RunReport, fmt: str = DEFAULT_FORMAT) -> None:
    observed = layer_overwrite(bronze, path, fmt, observe=[_rows()])
    report.rows["bronze"] = observed["rows"]
    report.paths["bronze"] = path
    log.info("bronze rows written: %s", observed["rows"])


def bronze_ingest(
    spark: SparkSession,
    source: str,
    bronze_path: str,
    source_file: str | None = None,
    schema=RAW_SCHEMA,
    fmt: str = DEFAULT_FORMAT,
    report: RunReport | None = None,
    glob: str = "*",
) -> RunReport:
    """Load a raw CSV into the bronze layer, replacing it, with lineage columns.

    Fields are read by the header of their own file: columns may stand in any
    order, and those beyond ``schema`` are kept as text.  No types are inferred.
    ``source_file`` names the raw file in the lineage; by default each row
    records the name of the file it was read from.
    """
    report = report or RunReport()
    rows = scan_by_header(spark, source, schema, glob)
    bronze = add_lineage(rows, source_file if source_file is not None else F.col(FILE))
    bronze = bronze.select(*[c for c in rows.columns if c != FILE], *LINEAGE_COLUMNS)
    write_bronze(bronze, bronze_path, report, fmt)
    return report


def silver_build(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    fmt: str = DEFAULT_FORMAT,
    report: RunReport | None = None,
) -> RunReport:
    """Profile bronze, clean it into silver and replace the silver layer.

    Duplicates are found on all columns of the raw files; lineage columns are
    carried along.
    """
    report = report or RunReport()
    bronze = layer_scan(spark, bronze_path, fmt)
    lineage = [c for c in bronze.columns if c in (*LINEAGE_COLUMNS, BATCH_DATE)]
    raw_cols = [c for c in bronze.columns if c not in lineage]
    with temporary_stages():
        # One shuffle groups identical raw rows: the groups are the deduplicated
        # rows, and their copy counts give the quality report.
        grouped = copy_counts(bronze, raw_cols, keep=lineage)
        # The quality counts (weighted by copies) are observed while the groups are
        # staged, so they need no pass of their own.
        copies, observed = stage(grouped, "silver-copies", observe=copy_measures(raw_cols))
        report.quality = {name: int(observed[name]) for name in quality_metric_names(raw_cols)}
        log.info("quality report before cleaning: %s", report.quality)
        silver = clean_from_copies(copies).select(*bronze.columns)
        observe = [_rows()] + [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in silver.columns]
        observed = layer_overwrite(silver, silver_path, fmt, observe=observe)
    report.rows["silver"] = observed.pop("rows")
    report.silver_nulls = {k[len("null_"):]: v for k, v in observed.items()}
    report.paths["silver"] = silver_path
    log.info("silver rows written: %s; nulls after cleaning: %s", report.rows["silver"], report.silver_nulls)
    return report


def gold_build(
    silver: DataFrame,
    gold_path: str,
    table: str = DASHBOARD_TABLE,
    fmt: str = DEFAULT_FORMAT,
    report: RunReport | None = None,
) -> RunReport:
    """Aggregate silver into gold, written once at ``gold_path`` and published as ``table``."""
    report = report or RunReport()
    observed = publish_table(gold_summary(silver), table, gold_path, fmt, observe=[_rows()])
    report.rows["gold"] = observed["rows"]
    report.paths["gold"] = gold_path
    log.info("gold rows written: %s, published as %s", observed["rows"], table)
    return report


def medallion_run(
    spark: SparkSession,
    source: str,
    root: str,
    source_file: str | None = None,
    table: str = DASHBOARD_TABLE,
    fmt: str = DEFAULT_FORMAT,
) -> RunReport:
    """Raw CSV to bronze, silver and gold under ``root``, then publish gold as ``table``."""
    layout = Layout(root)
    report = RunReport()
    bronze_ingest(spark, source, layout.bronze, source_file, fmt=fmt, report=report)
    # Rows read from the file against rows that the stored layer really holds.
    report.rows["raw"] = report.rows["bronze"]
    report.rows["bronze"] = layer_scan(spark, layout.bronze, fmt).count()
    silver_build(spark, layout.bronze, layout.silver, fmt=fmt, report=report)
    gold_build(layer_scan(spark, layout.silver, fmt), layout.gold, table, fmt, report)
    log.info("rows per layer: %s", report.rows)
    return report


def rerun_differences(
    spark: SparkSession,
    source: str,
    root: str,
    source_file: str | None = None,
    table: str = DASHBOARD_TABLE,
    fmt: str = DEFAULT_FORMAT,
) -> DataFrame:
    """Run the same raw file twice into the same places and compare what each run stored.

    One row per output (bronze, silver, gold, published); a rerun is safe when
    all are unchanged.  The outputs of the first run are copied aside, because
    the second run replaces them.
    """
    layout = Layout(root)

    def outputs() -> dict[str, DataFrame]:
        layers = {name: layer_scan(spark, getattr(layout, name), fmt) for name in ("bronze", "silver", "gold")}
        return {**layers, "published": published(spark, table)}

    medallion_run(spark, source, root, source_file, table, fmt)
    first = {name: stage(df, f"first-{name}") for name, df in outputs().items()}
    medallion_run(spark, source, root, source_file, table, fmt)
    rows = [stored_differences(first[name], df).select(F.lit(name).alias("output_name"), "*") for name, df in outputs().items()]
    return reduce(DataFrame.unionByName, rows)


def load_dated_drop(
    spark: SparkSession,
    landing: str,
    bronze_path: str,
    run_date: dt.date,
    fmt: str = DEFAULT_FORMAT,
    report: RunReport | None = None,
) -> RunReport:
    """Load the drop of the day before ``run_date`` into bronze; fails if it is missing."""
    report = report or RunReport()
    write_bronze(dated_batch_scan(spark, landing, run_date), bronze_path, report, fmt)
    return report


def daily_run(
    spark: SparkSession,
    landing: str,
    root: str,
    run_date: dt.date,
    table: str = DASHBOARD_TABLE,
    fmt: str = DEFAULT_FORMAT,
) -> RunReport:
    """The scheduled daily job: yesterday's dated drop through bronze, silver, gold and the KPI folders."""
    layout = Layout(root)
    report = RunReport()
    load_dated_drop(spark, landing, layout.bronze, run_date, fmt, report)
    silver_build(spark, layout.bronze, layout.silver, fmt=fmt, report=report)
    silver = layer_scan(spark, layout.silver, fmt)
    gold_build(silver, layout.gold, table, fmt, report)
    report.paths.update(publish_kpis(silver, root, fmt=fmt))
    return report


def refresh_from_bronze(
    spark: SparkSession,
    bronze_path: str,
    root: str,
    table: str = DASHBOARD_TABLE,
    fmt: str = DEFAULT_FORMAT,
) -> RunReport:
    """Rebuild silver and gold in full over an appended bronze layer.

    Deduplication ignores the lineage columns, so a record re-sent in a later
    drop counts once; medians and the mode are taken over all of silver.
    """
    layout = Layout(root)
    report = silver_build(spark, bronze_path, layout.silver, fmt=fmt)
    gold_build(layer_scan(spark, layout.silver, fmt), layout.gold, table, fmt, report)
    return report


def publish_kpis(silver: DataFrame, root: str, top_n: int = 10, fmt: str = DEFAULT_FORMAT) -> dict[str, str]:
    """Write the five gold KPI folders under ``root``; returns their paths by KPI name.

    All KPIs come from one grouping-sets pass over silver; that small result is
    stored once and the five folders are cut from it.
    """
    layout = Layout(root)
    paths = {}
    with temporary_stages():
        aggregate = stage(kpi_aggregate(silver), "kpi-aggregate")
        for name, frame in kpi_frames(silver, top_n, aggregate).items():
            paths[name] = layout.kpi(name)
            observed = layer_overwrite(frame, paths[name], fmt, observe=[_rows()])
            log.info("%s rows written: %s", name, observed["rows"])
    return paths


def read_kpis(spark: SparkSession, paths: dict[str, str], fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """The stored KPI folders as one labelled table."""
    return kpi_union({name: layer_scan(spark, path, fmt) for name, path in paths.items()})


def output_report(spark: SparkSession, root: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """What a run has stored under ``root``: rows, transactions and total value of each layer and KPI folder.

    Bronze and silver hold one row per transaction; bronze has no total, as its
    values are not repaired yet.
    """
    layout = Layout(root)
    rows, none = F.count(F.lit(1)), F.lit(None).cast("double")
    per_row = {"bronze": (layout.bronze, none), "silver": (layout.silver, decimal_sum("export_value_usd"))}
    grouped = {"gold": layout.gold, **{name: layout.kpi(name) for name in KPI_KEYS}}
    measures = {name: (path, rows, total) for name, (path, total) in per_row.items()}
    counted = F.coalesce(F.sum("transaction_count"), F.lit(0))
    measures |= {name: (path, counted, decimal_sum("total_export_value")) for name, path in grouped.items()}
    reports = [
        layer_scan(spark, path, fmt).agg(rows.alias("row_count"), transactions.alias("transaction_count"), total.alias("total_export_value"))
        .select(F.lit(name).alias("output_name"), "*")
        for name, (path, transactions, total) in measures.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def published(spark: SparkSession, table: str = DASHBOARD_TABLE) -> DataFrame:
    """The published dashboard table, read by name."""
    return table_scan(spark, table)
