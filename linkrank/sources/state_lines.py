"""Saved rank states as text: ``id<TAB>rank:n1,n2,...``, one page per line.

Reading: the id is the text before the first TAB; the rank is the text between
that TAB and the next ':', a finite decimal number ('1.0', '0.9150001',
'2.5E7'); the neighbours are the text after that ':', split on ',' with empty
pieces dropped and order and repeats kept. A page without out-links is written
``id<TAB>rank:`` and reads back with an empty list. An id that appears on more
than one otherwise valid line is a conflict: all of its lines are rejected, so
a resumed run never has to guess which rank is right. A missing (null) line
counts as one without a TAB.

Writing: the text form has no escaping, so a row whose id or neighbours hold a
TAB, ':', ',', CR or LF cannot be written; such rows are rejected (or sent to a
quarantine). Parquet carries any id and is the form jobs save by default.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.text import java_number_text
from linkrank.sources.edge_lines import Parsed, read_text_lines

NO_TAB = "no_tab"
EMPTY_ID = "empty_id"
NO_COLON = "no_colon"
BAD_RANK = "bad_rank"
REPEATED_ID = "repeated_id"
UNWRITABLE = "unwritable_text"

# Optional sign, digits with an optional fraction, optional exponent; no blanks.
RANK_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Characters the state text form cannot carry inside an id or a neighbour.
UNWRITABLE_PATTERN = "[\t:,\r\n]"

STATE_SCHEMA = "id STRING, rank DOUBLE, neighbors ARRAY<STRING>"


def classify_state_lines(lines: DataFrame, rank_type: str = "double") -> DataFrame:
    """Split each line and attach ``reason``: the first rule it breaks, else null.

    ``repeated_id`` is assigned to every otherwise valid line whose id occurs on
    more than one otherwise valid line.
    """
    line = F.col("line")
    tab = F.locate("\t", line)
    rest = line.substr(tab + 1, F.length(line))
    colon = F.locate(":", rest)
    rank_text = rest.substr(F.lit(1), colon - 1)
    parsed_rank = F.expr(f"try_cast(_rank_text AS {rank_type})")
    finite = parsed_rank.isNotNull() & ~F.isnan(parsed_rank) & (F.abs(parsed_rank) != F.lit(float("inf")))
    base_reason: Column = (
        F.when(line.isNull() | (tab == 0), F.lit(NO_TAB))
        .when(tab == 1, F.lit(EMPTY_ID))
        .when(colon == 0, F.lit(NO_COLON))
        .when(~F.col("_rank_text").rlike(RANK_PATTERN), F.lit(BAD_RANK))
        .when(~finite, F.lit(BAD_RANK))
    )
    split = (
        lines.withColumn("_rank_text", F.when((tab > 0) & (colon > 0), rank_text))
        .withColumn("reason", base_reason)
        .withColumn("id", F.when(tab > 1, line.substr(F.lit(1), tab - 1)))
        .withColumn("rank", F.when(F.col("reason").isNull(), parsed_rank))
        .withColumn(
            "neighbors",
            F.when(
                F.col("reason").isNull(),
                F.filter(F.split(rest.substr(colon + 1, F.length(line)), ",", -1), lambda x: x != ""),
            ),
        )
        .drop("_rank_text")
    )
    # Only ids are grouped; the lines, which may hold long lists, are matched with
    # the few repeated ones. Invalid lines have no id to match and stay where they are.
    valid = F.col("reason").isNull()
    repeated = (
        split.where(valid).groupBy("id").count().where("count > 1").select(F.col("id").alias("_repeated"))
    )
    good = split.where(valid).join(repeated, F.col("id") == F.col("_repeated"), "left")
    good = good.withColumn("reason", F.when(F.col("_repeated").isNotNull(), F.lit(REPEATED_ID))).select(split.columns)
    return good.unionByName(split.where(~valid))


def parse_state_lines(lines: DataFrame, rank_type: str = "double") -> Parsed:
    """Accepted state rows ``id, rank, neighbors`` and the quarantine
    ``file, line, reason`` (every rejected line, repeats kept)."""
    classified = classify_state_lines(lines, rank_type)
    rows = classified.where(F.col("reason").isNull()).select("id", "rank", "neighbors")
    head = ["file"] if "file" in lines.columns else []
    quarantine = classified.where(F.col("reason").isNotNull()).select(*head, "line", "reason")
    return Parsed(rows, quarantine)


def read_state(spark: SparkSession, path: str, format: str = "parquet", rank_type: str = "double") -> DataFrame:
    """Load a saved state as ``id, rank, neighbors``.

    ``format="text"`` applies the line rules above and drops rejected lines;
    ``"parquet"`` reads a state saved by :func:`write_state`.
    """
    if format == "parquet":
        return spark.read.parquet(path).select("id", "rank", "neighbors")
    if format == "text":
        return parse_state_lines(read_text_lines(spark, path), rank_type).rows
    raise ValueError("format must be 'parquet' or 'text'")


def writable(state: DataFrame) -> Column:
    """True when the row's id and neighbours can be written as state text."""
    bad_neighbor = F.exists(F.col("neighbors"), lambda n: n.rlike(UNWRITABLE_PATTERN))
    return ~(F.col("id").cast("string").rlike(UNWRITABLE_PATTERN) | bad_neighbor)


def state_line() -> Column:
    """``id<TAB>rank:n1,n2,...`` with the neighbours sorted by code point."""
    return F.concat(
        F.col("id").cast("string"),
        F.lit("\t"),
        java_number_text("rank"),
        F.lit(":"),
        F.array_join(F.sort_array(F.col("neighbors")), ","),
    )


def state_text(state: DataFrame) -> Parsed:
    """State rows as text lines.

    ``rows`` holds ``id, line`` for every writable row; ``quarantine`` holds
    ``id, rank, neighbors, reason`` for rows the text form cannot carry.
    """
    ok = writable(state)
    rows = state.where(ok).select("id", state_line().alias("line"))
    quarantine = state.where(~ok).select("id", "rank", "neighbors", F.lit(UNWRITABLE).alias("reason"))
    return Parsed(rows, quarantine)


def order_state(state: DataFrame, num_files: int | None = None) -> DataFrame:
    """Order rows by id (as bytes) within each output file.

    With ``num_files`` the rows are first hash-spread over that many files;
    otherwise the existing partitions become the files.
    """
    if num_files is not None:
        state = state.repartition(num_files, "id")
    return state.sortWithinPartitions("id")


def write_state(
    state: DataFrame,
    path: str,
    format: str = "parquet",
    num_files: int | None = None,
    quarantine_path: str | None = None,
) -> None:
    """Save a state to a new folder; an existing folder is an error.

    Text output is ordered by id within each file. A row the text form cannot
    carry goes to ``quarantine_path`` when one is given and fails the job
    otherwise.
    """
    if format == "parquet":
        order_state(state, num_files).write.mode("errorifexists").parquet(path)
        return
    if format != "text":
        raise ValueError("format must be 'parquet' or 'text'")
    if quarantine_path is None:
        failing = F.raise_error(F.concat(F.lit("id cannot be written as state text: "), F.col("id").cast("string")))
        lines = state.select("id", F.when(writable(state), state_line()).otherwise(failing).alias("line"))
    else:
        text = state_text(state)
        text.quarantine.write.mode("errorifexists").parquet(quarantine_path)
        lines = text.rows
    order_state(lines, num_files).select("line").write.mode("errorifexists").text(path)
