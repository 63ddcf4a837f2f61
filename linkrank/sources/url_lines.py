"""Whitespace-separated edge lines between URLs: ``src dst [more ...]``.

Tokens are maximal runs of characters other than ASCII whitespace; the no-break
space and other Unicode spaces are ordinary characters. The first token is the
source and the second the target; further tokens are ignored. A line is
malformed when it is empty (or missing), starts with whitespace, or has a
single token.
URLs are kept exactly: case, a trailing '/' and percent-encoding all matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.text import ASCII_WHITESPACE
from linkrank.sources.edge_lines import Parsed, read_text_lines

EMPTY = "empty"
LEADING_WHITESPACE = "leading_whitespace"
ONE_TOKEN = "one_token"

_WS = f"[{ASCII_WHITESPACE}]"
_TOKEN = f"[^{ASCII_WHITESPACE}]"
_TWO_TOKENS = f"^{_TOKEN}+{_WS}+{_TOKEN}"
_THREE_TOKENS = f"^{_TOKEN}+{_WS}+{_TOKEN}+{_WS}+{_TOKEN}"


def classify_url_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``src``, ``dst``, ``reason`` (null when valid) and ``extra_tokens``."""
    line = F.col(line_col)
    reason = (
        F.when(line.isNull() | (F.length(line) == 0), F.lit(EMPTY))
        .when(line.rlike(f"^{_WS}"), F.lit(LEADING_WHITESPACE))
        .when(~line.rlike(_TWO_TOKENS), F.lit(ONE_TOKEN))
    )
    valid = F.col("reason").isNull()
    return (
        lines.withColumn("reason", reason)
        .withColumn("src", F.when(valid, F.regexp_extract(line, f"^({_TOKEN}+)", 1)))
        .withColumn("dst", F.when(valid, F.regexp_extract(line, f"^{_TOKEN}+{_WS}+({_TOKEN}+)", 1)))
        .withColumn("extra_tokens", valid & line.rlike(_THREE_TOKENS))
    )


def parse_url_lines(lines: DataFrame) -> Parsed:
    """Typed URL edges ``file, src, dst`` (repeats kept) and the quarantine
    ``file, line, reason``."""
    classified = classify_url_lines(lines)
    head = ["file"] if "file" in lines.columns else []
    rows = classified.where(F.col("reason").isNull()).select(*head, "src", "dst")
    quarantine = classified.where(F.col("reason").isNotNull()).select(*head, "line", "reason")
    return Parsed(rows, quarantine)


def read_edges_whitespace(spark: SparkSession, path: str, on_malformed: str = "fail") -> DataFrame:
    """Edges ``src, dst`` from text files of whitespace-separated lines.

    ``on_malformed="fail"`` raises on the first malformed line, ``"drop"`` skips it.
    """
    classified = classify_url_lines(read_text_lines(spark, path))
    if on_malformed == "drop":
        return classified.where(F.col("reason").isNull()).select("src", "dst")
    if on_malformed != "fail":
        raise ValueError("on_malformed must be 'fail' or 'drop'")
    checked = F.when(
        F.col("reason").isNotNull(),
        F.raise_error(F.concat(F.lit("malformed edge line ("), F.col("reason"), F.lit("): "), F.col("line"))),
    ).otherwise(F.col("src"))
    return classified.select(checked.alias("src"), "dst")
