"""Loading colon edge lines: typed edges, a quarantine, and ingest reports.

Raw lines come as ``file, line, fetched_at``. Valid lines become typed edges
``file, src, dst, fetched_at``; malformed ones go to a quarantine with the
reason, so ``edges + quarantine`` always accounts for every input line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.text import crawl_day, utc_date
from linkrank.session import new_run_folder, require_absent
from linkrank.sources import edge_lines as edge_src
from linkrank.sources.tables import EDGE_LINES, read_table


def ingest_edge_lines(lines: DataFrame, edges_path: str, quarantine_path: str) -> None:
    """Save the typed edges of ``lines`` and its quarantine to two new folders."""
    spark = lines.sparkSession
    require_absent(spark, edges_path)
    require_absent(spark, quarantine_path)
    parsed = edge_src.parse_edge_lines(lines)
    parsed.quarantine.write.mode("errorifexists").parquet(quarantine_path)
    parsed.rows.write.mode("errorifexists").parquet(edges_path)


def parse_edge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed edges of the edge-line table, saved with their quarantine.

    The saved edge table is returned; the quarantine sits beside it.
    """
    folder = new_run_folder(spark, "edge-ingest")
    ingest_edge_lines(read_table(spark, tables_dir, EDGE_LINES), f"{folder}/edges", f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/edges").select("file", "src", "dst", "fetched_at")


PARSE_EDGE_LINES_SQL = """
SELECT file, substr(line, 1, strpos(line, ':') - 1) AS src, substr(line, strpos(line, ':') + 1) AS dst,
       fetched_at
FROM edge_lines WHERE strpos(line, ':') > 1 AND strpos(line, ':') < length(line)
"""


def quarantine_edge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every malformed edge line with its file and reason, repeats kept."""
    return edge_src.parse_edge_lines(read_table(spark, tables_dir, EDGE_LINES)).quarantine


QUARANTINE_EDGE_LINES_SQL = """
SELECT file, line,
       CASE WHEN strpos(line, ':') = 0 THEN 'no_separator'
            WHEN strpos(line, ':') = 1 THEN 'empty_source' ELSE 'empty_target' END AS reason
FROM edge_lines WHERE NOT (strpos(line, ':') > 1 AND strpos(line, ':') < length(line))
"""


def file_ingest_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: line counts, malformed lines, distinct links and the
    fetch-time range.

    Lines are first counted per ``(file, src, dst)`` -- all malformed lines of a
    file share one group -- so the second grouping sees one row per distinct
    link, and both run with partial aggregation.
    """
    classified = edge_src.classify_edge_lines(read_table(spark, tables_dir, EDGE_LINES))
    valid = F.col("reason").isNull()
    per_link = classified.groupBy("file", "src", "dst", valid.alias("valid")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("fetched_at").alias("min_fetched_at"),
        F.max("fetched_at").alias("max_fetched_at"),
        F.count(F.when(F.col("fetched_at").isNull(), F.lit(1))).alias("missing"),
    )
    return per_link.groupBy("file").agg(
        F.sum("lines").alias("lines"),
        F.sum(F.when(F.col("valid"), F.col("lines")).otherwise(F.lit(0))).alias("valid_lines"),
        F.sum(F.when(~F.col("valid"), F.col("lines")).otherwise(F.lit(0))).alias("malformed_lines"),
        F.count(F.when(F.col("valid"), F.lit(1))).alias("distinct_edges"),
        F.min("min_fetched_at").alias("min_fetched_at"),
        F.max("max_fetched_at").alias("max_fetched_at"),
        F.sum("missing").alias("missing_fetch_time"),
    )


FILE_INGEST_STATS_SQL = """
WITH s AS (SELECT file, line, fetched_at, strpos(line, ':') AS p FROM edge_lines),
c AS (SELECT file, fetched_at, p > 1 AND p < length(line) AS ok,
             CASE WHEN p > 1 AND p < length(line) THEN substr(line, 1, p - 1) END AS src,
             CASE WHEN p > 1 AND p < length(line) THEN substr(line, p + 1) END AS dst FROM s)
SELECT file, count(*) AS lines, count(*) FILTER (WHERE ok) AS valid_lines,
       count(*) FILTER (WHERE NOT ok) AS malformed_lines,
       count(DISTINCT (src, dst)) FILTER (WHERE ok) AS distinct_edges,
       min(fetched_at) AS min_fetched_at, max(fetched_at) AS max_fetched_at,
       count(*) FILTER (WHERE fetched_at IS NULL) AS missing_fetch_time
FROM c GROUP BY file
"""


def late_edge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl day: lines, lines fetched before that day (by UTC date), lines
    without a fetch time, and the largest lateness in days."""
    return late_line_counts(read_table(spark, tables_dir, EDGE_LINES).select("file", "fetched_at"))


def late_line_counts(lines: DataFrame) -> DataFrame:
    """The per-day lateness report over ``file, fetched_at`` rows."""
    day = crawl_day("file")
    fetched = utc_date("fetched_at")
    lateness = F.datediff(F.col("day"), F.col("fetch_day"))
    return (
        lines.select(day.alias("day"), fetched.alias("fetch_day"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("fetch_day") < F.col("day"), F.lit(1))).alias("late_lines"),
            F.count(F.when(F.col("fetch_day").isNull(), F.lit(1))).alias("unknown_time"),
            F.max(F.when(F.col("fetch_day") < F.col("day"), lateness)).cast("int").alias("max_lateness_days"),
        )
    )


LATE_EDGE_LINES_SQL = """
WITH d AS (
  SELECT CAST(regexp_extract(file, 'day=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS day,
         CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_day
  FROM edge_lines)
SELECT day, count(*) AS lines, count(*) FILTER (WHERE fetch_day < day) AS late_lines,
       count(*) FILTER (WHERE fetch_day IS NULL) AS unknown_time,
       CAST(max(day - fetch_day) FILTER (WHERE fetch_day < day) AS INTEGER) AS max_lateness_days
FROM d GROUP BY day
"""


def edge_lines_by_fetch_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date: lines delivered in that crawl day's files beside lines whose
    page was fetched on that UTC date, to size how far the crawler lags."""
    return lines_by_day(read_table(spark, tables_dir, EDGE_LINES).select("file", "fetched_at"))


def lines_by_day(lines: DataFrame) -> DataFrame:
    """``day, delivered_lines, fetched_lines`` over ``file, fetched_at`` rows.

    Each line is tagged once with its crawl day and once with its fetch date,
    and both counts come out of one grouping, so there is no join and only
    partial counts per date are shuffled.
    """
    tags = F.array(
        F.struct(crawl_day("file").alias("day"), F.lit(True).alias("delivered")),
        F.struct(utc_date("fetched_at").alias("day"), F.lit(False).alias("delivered")),
    )
    tagged = lines.select(F.explode(tags).alias("t")).select("t.day", "t.delivered").where(F.col("day").isNotNull())
    return tagged.groupBy("day").agg(
        F.count(F.when(F.col("delivered"), F.lit(1))).alias("delivered_lines"),
        F.count(F.when(~F.col("delivered"), F.lit(1))).alias("fetched_lines"),
    )


EDGE_LINES_BY_FETCH_DAY_SQL = """
WITH d AS (
  SELECT CAST(regexp_extract(file, 'day=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS day, TRUE AS delivered
  FROM edge_lines
  UNION ALL
  SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day, FALSE AS delivered FROM edge_lines)
SELECT day, count(*) FILTER (WHERE delivered) AS delivered_lines, count(*) FILTER (WHERE NOT delivered) AS fetched_lines
FROM d WHERE day IS NOT NULL GROUP BY day
"""
