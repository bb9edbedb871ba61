"""Values at the edges of what parsing, sums and deadlines must keep apart."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tradelake.functions.csvtext import field_count
from tradelake.functions.numeric import decimal_sum, parse_number
from tradelake.operators.landing import drop_presence
from tradelake.streaming.ingest import incremental_ingest


def total(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v double").agg(decimal_sum("v")).first()[0]


def test_sums_keep_small_and_huge_values(spark):
    assert abs(total(spark, [0.004, 0.004, 0.004]) - 0.012) < 1e-15
    assert total(spark, [1e37, 1.0]) == 1e37
    assert total(spark, [0.1, 0.2, None]) == 0.3


def test_number_followed_by_a_line_break_is_not_a_number(spark):
    frame = spark.createDataFrame([("7",), ("7\n",), (" 7 ",)], "q string")
    assert [r[0] for r in frame.select(parse_number("q")).collect()] == [7.0, None, 7.0]


def test_long_quoted_fields_are_counted(spark):
    lines = ['a,"' + "x," * 50_000 + '",b', 'a,"' + '""' * 10_000 + '",b']
    frame = spark.createDataFrame([(x,) for x in lines], "line string")
    assert [r[0] for r in frame.select(field_count("line")).collect()] == [3, 3]


def test_fractions_of_a_second_count_for_deadlines(spark):
    names = ["exports_raw_01_03_2026.csv", "exports_raw_02_03_2026.csv", "exports_raw_03_03_2026.csv"]
    times = ["2026-03-02 10:00:00.0", "2026-03-03 10:00:00.5", "2026-03-04 12:00:00.5"]
    files = spark.createDataFrame(list(zip(names, times)), "file_name string, at string").select("file_name", F.expr("to_timestamp(at || ' UTC', 'yyyy-MM-dd HH:mm:ss.S z')").alias("arrived_at"))
    found = drop_presence(files, dt.date(2026, 3, 2), dt.date(2026, 3, 4))
    assert {r.expected_file: r.status for r in found.collect()} == dict(zip(names, ["ready", "waited", "timed_out"]))


def test_a_drop_with_an_old_modification_time_is_loaded(spark, scratch):
    landing, bronze = f"{scratch}/landing", f"{scratch}/bronze"
    os.makedirs(landing)
    header = "record_id,country,year,product_category,export_value_usd,quantity,growth_rate_pct,region,exporter\n"
    for day, stamp in (("01", None), ("02", 0)):
        path = f"{landing}/exports_raw_{day}_03_2026.csv"
        with open(path, "w") as file:
            file.write(header + f"TX{day},Astrevia,2020,Tea,1.0,2,3.0,North,Firm\n")
        if stamp is not None:
            os.utime(path, (stamp, stamp))
        incremental_ingest(spark, landing, bronze, f"{scratch}/checkpoint")
    assert spark.read.parquet(bronze).count() == 2
