"""Layers built from silver beside the daily ones: gold without outliers, silver with regions filled in."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradelake.operators.gold import kpi_by_region
from tradelake.operators.outliers import SUSPECT, gold_without_suspects, mark_outliers
from tradelake.operators.regions import fill_regions
from tradelake.plans.medallion import Layout
from tradelake.session import stage, temporary_stages
from tradelake.sources.files import DEFAULT_FORMAT, layer_overwrite


def build_outlier_free_gold(silver: DataFrame, root: str, fmt: str = DEFAULT_FORMAT) -> dict[str, str]:
    """Store gold without implausibly large records, and those records with all their columns, under ``root``.

    Returns the paths of ``gold`` and ``suspects``.
    """
    paths = {"gold": Layout(root).gold, "suspects": f"{root}/suspects"}
    with temporary_stages():
        marked = stage(mark_outliers(silver), "marked")
        layer_overwrite(marked.where(SUSPECT).drop(SUSPECT), paths["suspects"], fmt)
        layer_overwrite(gold_without_suspects(marked), paths["gold"], fmt)
    return paths


def build_region_enriched_silver(silver: DataFrame, root: str, fmt: str = DEFAULT_FORMAT) -> dict[str, str]:
    """Store silver with missing regions filled in, and the region KPI made from it, under ``root``."""
    layout = Layout(root)
    paths = {"silver": layout.silver, "kpi_by_region": layout.kpi("kpi_by_region")}
    with temporary_stages():
        layer_overwrite(fill_regions(silver), paths["silver"], fmt)
        enriched = silver.sparkSession.read.format(fmt).load(paths["silver"])
        layer_overwrite(kpi_by_region(enriched), paths["kpi_by_region"], fmt)
    return paths
