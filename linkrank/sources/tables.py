"""Named input tables in a folder of Parquet files (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.sources.edge_lines import edges_from_lines, parse_edge_lines
from linkrank.sources.url_lines import parse_url_lines

EDGE_LINES = "edge_lines"
URL_LINES = "url_lines"
STATE_LINES = "state_lines"
LINK_PAIRS = "link_pairs"
PAGE_COPIES = "page_copies"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def colon_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``src, dst`` of every valid colon edge line, repeats kept."""
    return edges_from_lines(read_table(spark, tables_dir, EDGE_LINES).select("line"))


def colon_edges_with_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file, src, dst, fetched_at`` of every valid colon edge line."""
    return parse_edge_lines(read_table(spark, tables_dir, EDGE_LINES)).rows


def url_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``src, dst`` of every valid URL edge line, repeats kept."""
    return parse_url_lines(read_table(spark, tables_dir, URL_LINES).select("line")).rows


def typed_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``src, dst`` rows of the typed integer edge table with both ends present."""
    pairs = read_table(spark, tables_dir, LINK_PAIRS).select("src", "dst")
    return pairs.where(pairs.src.isNotNull() & pairs.dst.isNotNull())
