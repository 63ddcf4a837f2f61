"""Approximate reports over the colon edge lines and their ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import sketches
from linkrank.plans.rank_reports import rank_retain_edges
from linkrank.sources.tables import colon_edges

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct pages in the edge graph (HyperLogLog++)."""
    return sketches.approx_distinct_pages(colon_edges(spark, tables_dir))


def approx_distinct_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct targets of every source (one sketch per source)."""
    return sketches.approx_distinct_targets(colon_edges(spark, tables_dir))


def approx_heavy_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages receiving at least a thousandth of all lines, with their in-degree."""
    return sketches.heavy_targets(colon_edges(spark, tables_dir), share=0.001)


def approx_rank_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of the ten-step retain ranks."""
    return sketches.rank_quantiles(rank_retain_edges(spark, tables_dir), QUANTILES)
