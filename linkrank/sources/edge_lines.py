"""Colon-separated edge lines: ``src:dst``, one link per line.

The source is the text before the first separator and the target everything
after it, kept exactly as written (it may hold further colons, spaces or a
trailing CR). A missing (null) line counts as one without a separator. Nothing is trimmed, case-folded or Unicode-normalised, so ``42``,
``0042`` and ``42 `` are three different pages. A line is malformed when it has
no separator or either side is empty; the reason is kept for the quarantine.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NO_SEPARATOR = "no_separator"
EMPTY_SOURCE = "empty_source"
EMPTY_TARGET = "empty_target"


class Parsed(NamedTuple):
    """Valid rows and quarantined rows of one parse, both lazy."""

    rows: DataFrame
    quarantine: DataFrame


def classify_edge_lines(lines: DataFrame, sep: str = ":", line_col: str = "line") -> DataFrame:
    """Add ``src``, ``dst`` and ``reason`` (null on valid lines) to every row."""
    if not sep:
        raise ValueError("separator must be non-empty")
    line = F.col(line_col)
    pos = F.locate(sep, line)
    after = pos + F.lit(len(sep))
    reason: Column = (
        F.when(line.isNull() | (pos == 0), F.lit(NO_SEPARATOR))
        .when(pos == 1, F.lit(EMPTY_SOURCE))
        .when(after > F.length(line), F.lit(EMPTY_TARGET))
    )
    return (
        lines.withColumn("_pos", pos)
        .withColumn("reason", reason)
        .withColumn("src", F.when(F.col("reason").isNull(), line.substr(F.lit(1), F.col("_pos") - 1)))
        .withColumn(
            "dst",
            F.when(
                F.col("reason").isNull(),
                line.substr(F.col("_pos") + F.lit(len(sep)), F.length(line)),
            ),
        )
        .drop("_pos")
    )


def parse_edge_lines(lines: DataFrame, sep: str = ":", keep: tuple[str, ...] = ("file", "fetched_at")) -> Parsed:
    """Split edge lines into typed edges and a quarantine.

    ``rows`` has the columns of ``keep`` that exist in the input (file and fetch
    time by default) around ``src`` and ``dst``, one row per valid line, repeats
    kept. ``quarantine`` has ``file, line, reason`` for every malformed line.
    """
    classified = classify_edge_lines(lines, sep)
    present = [c for c in keep if c in lines.columns]
    head = [c for c in present if c == "file"]
    tail = [c for c in present if c != "file"]
    rows = classified.where(F.col("reason").isNull()).select(*head, "src", "dst", *tail)
    qcols = [c for c in ("file",) if c in lines.columns] + ["line", "reason"]
    quarantine = classified.where(F.col("reason").isNotNull()).select(*qcols)
    return Parsed(rows, quarantine)


def edges_from_lines(lines: DataFrame, sep: str = ":") -> DataFrame:
    """Just ``src, dst`` of every valid line (repeats kept), for graph operators."""
    return parse_edge_lines(lines, sep, keep=()).rows


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text file or folder as ``file, line``.

    Lines end at LF only, so a trailing CR stays part of the line, as it does in
    the target of an edge.
    """
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")
    )


def read_edges_delimited(
    spark: SparkSession, path: str, sep: str = ":", on_malformed: str = "fail"
) -> DataFrame:
    """Edges ``src, dst`` from text files of ``src<sep>dst`` lines.

    With ``on_malformed="fail"`` the first malformed line stops the job with an
    error naming it; with ``"drop"`` malformed lines are skipped.
    """
    classified = classify_edge_lines(read_text_lines(spark, path), sep)
    return _apply_malformed_policy(classified, on_malformed)


def _apply_malformed_policy(classified: DataFrame, on_malformed: str) -> DataFrame:
    if on_malformed == "drop":
        return classified.where(F.col("reason").isNull()).select("src", "dst")
    if on_malformed != "fail":
        raise ValueError("on_malformed must be 'fail' or 'drop'")
    checked = F.when(
        F.col("reason").isNotNull(),
        F.raise_error(F.concat(F.lit("malformed edge line ("), F.col("reason"), F.lit("): "), F.col("line"))),
    ).otherwise(F.col("src"))
    return classified.select(checked.alias("src"), "dst")
