"""Edge cases of the cleaning, quality and dashboard rules."""

import math

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tests.tiny import tiny
from tradelake.functions.numeric import parse_number
from tradelake.operators import audit, clean, dashboard, gold, quality
from tradelake.schema import RAW_SCHEMA


def one_col(spark, values, dtype=StringType(), name="x"):
    return spark.createDataFrame([(v,) for v in values], StructType([StructField(name, dtype)]))


def test_parse_quantity_forms(spark):
    texts = ["7 units", " 7 ", "1e3", "12 units units", "-5", "7units", "7 Units", "1,200", "N/A", None,
             "7d", "Infinity", "NaN", "\t7", "12.5", ".5", "5."]
    df = one_col(spark, texts, name="quantity")
    got = [r["quantity"] for r in clean.parse_quantity(df).collect()]
    assert got == [7.0, 7.0, 1000.0, 12.0, -5.0, None, None, None, None, None,
                   None, None, None, None, 12.5, 0.5, 5.0]


def test_bad_format_counts_token_case_sensitively(spark):
    df = one_col(spark, ["7 units", "7units", "7 units units", "7 Units", "N/A", "1,204", None], name="quantity")
    assert quality.bad_format_count(df).first()[0] == 3


def test_impute_median_null_and_nan(spark):
    df = one_col(spark, [1.0, 2.0, 3.0, 4.0, None, float("nan")], DoubleType(), "v")
    got = [r["v"] for r in clean.impute_median(df, ["v"]).collect()]
    assert got == [1.0, 2.0, 3.0, 4.0, 2.0, 2.0]


def test_impute_median_without_values(spark):
    df = one_col(spark, [None, float("nan")], DoubleType(), "v")
    got = [r["v"] for r in clean.impute_median(df, ["v"]).collect()]
    assert got[0] is None and math.isnan(got[1])
    empty = one_col(spark, [], DoubleType(), "v")
    assert clean.impute_median(empty, ["v"]).count() == 0


def test_mode_ties_and_nulls(spark):
    df = one_col(spark, ["b", "a", "b", "a", None, None, None], name="product_category")
    assert clean.column_mode(df).collect()[0]["mode"] == "a"
    filled = clean.impute_mode(df.withColumn("country", F.lit(None).cast("string")))
    assert [r["product_category"] for r in filled.collect()].count("a") == 5
    only_nulls = one_col(spark, [None, None], name="product_category")
    row = clean.column_mode(only_nulls).first()
    assert (row["mode"], row["mode_count"]) == ("Unknown", 0)


def test_title_case_and_trim(spark):
    df = one_col(spark, ["USA", "côte d'ivoire", "   ", "\tveldoria", "PORT-VESSALY", "CÔTE AMBRINE", None], name="country")
    got = [r["country"] for r in clean.title_case(df).collect()]
    assert got == ["Usa", "Côte D'ivoire", "", "\tveldoria", "Port-vessaly", "Côte Ambrine", None]
    cat = one_col(spark, ["\tMachinery", " Fuels ", "  machinery  "], name="product_category")
    assert [r[0] for r in clean.trim_text(cat).collect()] == ["\tMachinery", " Fuels", "machinery"]


def test_fix_negatives(spark):
    df = one_col(spark, [-3.5, -0.0, 0.0, None, float("nan")], DoubleType(), "export_value_usd")
    got = [r[0] for r in clean.fix_negatives(df).collect()]
    assert got[:4] == [3.5, 0.0, 0.0, None] and math.isnan(got[4])
    assert str(got[1]) == "0.0"


def test_dedup_null_nan_and_case(spark):
    # Made-up rows: three copies of a row of nulls and NaN, and two rows differing only in case.
    rows = [("1", None, 1, None, float("nan"), None, None, None, None)] * 3 + [
        ("2", "India", 1, "x", 1.0, "1", 1.0, "r", "e"),
        ("2", "INDIA", 1, "x", 1.0, "1", 1.0, "r", "e"),
    ]
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    assert clean.drop_duplicates(df).count() == 3
    assert quality.duplicate_count(df).first()[0] == 2
    groups = quality.duplicate_groups(df).collect()
    assert len(groups) == 1 and groups[0]["copies"] == 3


def test_dedup_ignores_lineage_columns(spark):
    df = tiny(spark).withColumn("source_file", F.monotonically_increasing_id().cast("string"))
    assert clean.drop_duplicates(df, ignore=["source_file"]).count() == 8


def test_empty_input_counts_are_zero(spark):
    empty = spark.createDataFrame([], RAW_SCHEMA)
    report = {r["metric"]: r["value"] for r in quality.quality_report(empty).collect()}
    assert len(report) == 14 and set(report.values()) == {0}
    assert quality.duplicate_count(empty).first()[0] == 0
    assert quality.negative_count(empty).first()[0] == 0
    assert list(quality.null_profile(empty).first()) == [0] * 9


def test_format_usd(spark):
    df = one_col(spark, [1234567.125, 5.5, 0.0], DoubleType(), "total_export_value")
    got = [r["total_export_value_usd"] for r in dashboard.format_usd(df).collect()]
    assert got == ["$1,234,567.13", "$5.50", "$0.00"]


def test_parse_number_is_a_builtin_expression(spark):
    df = one_col(spark, ["1"], name="q").select(parse_number("q").alias("v"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_exporter_name_audit(spark):
    from tradelake.operators import audit

    # Made-up firm names: two spellings of one firm and one overlong name.
    rows = [
        ("1", "X", 2020, "c", 1.0, "1", 1.0, "r", "Acme  Trading"),
        ("2", "X", 2020, "c", 1.0, "1", 1.0, "r", "acme trading"),
        ("3", "X", 2020, "c", 1.0, "1", 1.0, "r", "Solo Works"),
        ("4", "X", 2020, "c", 1.0, "1", 1.0, "r", "L" * 121),
        ("5", "X", 2020, "c", 1.0, "1", 1.0, "r", None),
    ]
    got = {r["exporter"]: (r["spellings"], r["too_long"]) for r in audit.exporter_name_audit(spark.createDataFrame(rows, RAW_SCHEMA)).collect()}
    assert got == {"Acme  Trading": (2, False), "acme trading": (2, False), "L" * 121: (1, True)}


def test_title_case_uses_simple_case_mappings(spark):
    # Letters whose full lower-case or title-case form differs from the simple one.
    df = one_col(spark, ["\u0130ZMIR", "\u01c6ep", "\u01c4EP", "a \u01c5EP", "\u039f\u0394\u039f\u03a3"], name="country")
    got = [r["country"] for r in clean.title_case(df).collect()]
    assert got == ["Izmir", "\u01c4ep", "\u01c4ep", "A \u01c4ep", "\u039f\u03b4\u03bf\u03c3"]


def test_reconciliation_notices_a_lost_row(spark):
    raw = tiny(spark)
    copies = quality.copy_counts(raw, raw.columns)
    for kept, holds in ((copies, True), (copies.where("record_id != '8'"), False)):
        silver = clean.clean_from_copies(kept)
        checks = audit.layer_reconciliation(raw, silver, gold.gold_summary(silver), copies=kept).collect()
        assert {r["check_name"]: r["holds"] for r in checks}["silver_rows"] is holds
