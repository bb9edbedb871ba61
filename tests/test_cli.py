"""The command line runs the medallion plan end to end."""

import json

from tests.test_plans import csv_text, write
from tests.tiny import TINY_ROWS
from tradelake.__main__ import main


def test_medallion_and_kpis_from_the_command_line(spark, scratch, capsys):
    source = write(f"{scratch}/landing/exports_raw.csv", csv_text(TINY_ROWS))
    assert main(["medallion", "--source", source, "--root", f"{scratch}/lake", "--source-file", "exports_raw.csv"]) == 0
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert report["rows"]["silver"] == 8 and report["rows"]["gold"] == 6
    assert main(["kpis", "--root", f"{scratch}/lake"]) == 0
    paths = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert set(paths) == {"kpi_by_country", "kpi_by_category", "kpi_yearly_trend", "kpi_by_region", "kpi_top_exporters"}
    assert spark.read.parquet(paths["kpi_top_exporters"]).count() == 5
