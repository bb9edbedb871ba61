"""Physical plans: built-in expressions only, filters and columns pushed to the scan."""

import os

from tradelake import jobs
from tradelake.operators import clean, dashboard, gold, quality
from tradelake.session import stage
from tradelake.sources import tables


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udf_in_table_jobs(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for job in (jobs.quality_report_job, jobs.parse_quantity_job, jobs.title_case_job, jobs.malformed_drop_lines_job,
                jobs.quality_report_by_drop_job, jobs.cross_file_resends_job):
        text = plan_text(job(spark, folder))
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_country_filter_reaches_the_scan(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    path = f"{scratch}/gold"
    jobs.gold_summary_job(spark, folder).write.parquet(path)
    g = spark.read.parquet(path)
    text = plan_text(dashboard.value_by_country(dashboard.country_filter(g, "Veldoria")))
    assert "PushedFilters: [IsNotNull(country), EqualTo(country,Veldoria)]" in text


def test_counts_read_only_needed_columns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    text = plan_text(quality.negative_count(tables.trade_records(spark, folder)))
    assert "ReadSchema: struct<export_value_usd:double>" in text


def test_gold_is_partial_then_final_aggregate(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    silver = tables.trade_records(spark, folder)
    text = plan_text(gold.kpi_by_country(silver))
    assert text.count("HashAggregate") >= 2 and "Exchange hashpartitioning(country" in text


def test_dashboard_and_kpis_read_their_input_once(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    jobs.gold_summary_job(spark, folder).write.parquet(f"{scratch}/gold")
    stored_gold = spark.read.parquet(f"{scratch}/gold")
    for df in (dashboard.dashboard_view(stored_gold), dashboard.dashboard_serving(stored_gold)):
        text = plan_text(df)
        assert text.count("FileScan parquet") == 1 and "Expand" in text
    silver = tables.trade_records(spark, folder)
    text = plan_text(gold.kpi_aggregate(silver))
    assert text.count("FileScan parquet") == 1 and "Expand" in text


def test_rows_are_moved_once_before_copies_are_sought(spark, data_dir):
    """Grouped where they are read, all rows of a task would be held there."""
    raw = tables.trade_records(spark, os.path.join(data_dir, "sf0.001"))
    for df in (clean.drop_duplicates(raw), clean.drop_duplicates(raw, ["region"]), quality.copy_counts(raw), quality.duplicate_groups(raw)):
        text = plan_text(df)
        assert text.count("Exchange") == 1 and text.rindex("Aggregate") < text.index("Exchange")


def test_jobs_move_rows_before_they_drop_copies(spark, data_dir, monkeypatch):
    """What silver, its group keys and the medians store first, which gold and the dashboard start from too."""
    plans = []

    def recorded(df, *args, **kwargs):
        plans.append(plan_text(df))
        return stage(df, *args, **kwargs)

    for module in (clean, jobs):
        monkeypatch.setattr(module, "stage", recorded)
    for job in (jobs.clean_silver_exact_job, jobs.groups_by_year_job, jobs.impute_median_job):
        plans.clear()
        job(spark, os.path.join(data_dir, "sf0.001"))
        assert plans[0].count("Exchange") == 1 and plans[0].rindex("Aggregate") < plans[0].index("Exchange")
