"""The URL link graph: ingest, per-file reports, host roll-ups and URL ranking.

URL edges are read from whitespace-separated lines (see
:mod:`linkrank.sources.url_lines`). URL ranking follows the prune rule on
distinct links, as the original Spark ranking program did; hosts are ranked
under the retain rule over distinct host-to-host links.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.text import merged_url, report_line, url_host
from linkrank.operators import graph, ranking
from linkrank.session import new_run_folder, require_absent
from linkrank.sources import url_lines as url_src
from linkrank.sources.edge_lines import read_text_lines
from linkrank.sources.tables import URL_LINES, read_table, url_edges

# ASCII whitespace and token characters as regular-expression classes (SQL side).
_WS = r"[ \t\n\x0B\f\r]"
_TOK = r"[^ \t\n\x0B\f\r]"

URL_EDGE_CTE = f"""
WITH u AS (
  SELECT file, line, regexp_matches(line, '^{_TOK}+{_WS}+{_TOK}') AS ok FROM url_lines
), e AS (
  SELECT file, regexp_extract(line, '^({_TOK}+)', 1) AS src,
         regexp_extract(line, '^{_TOK}+{_WS}+({_TOK}+)', 1) AS dst,
         regexp_matches(line, '^{_TOK}+{_WS}+{_TOK}+{_WS}+{_TOK}') AS extra
  FROM u WHERE ok
)
"""

# Host of a URL in SQL: after the first '://' up to '/', '?', '#' or the end,
# ASCII letters lower-cased; empty means none.
HOST_SQL_TEMPLATE = (
    "nullif(translate(regexp_extract({u}, '://([^/?#]*)', 1), "
    "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')"
)


def ingest_url_lines(lines: DataFrame, edges_path: str, quarantine_path: str) -> None:
    """Save typed URL edges and the quarantine of ``lines`` to two new folders."""
    spark = lines.sparkSession
    require_absent(spark, edges_path)
    require_absent(spark, quarantine_path)
    parsed = url_src.parse_url_lines(lines)
    parsed.quarantine.write.mode("errorifexists").parquet(quarantine_path)
    parsed.rows.write.mode("errorifexists").parquet(edges_path)


def parse_url_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed URL edges ``file, src, dst``, saved with their quarantine."""
    folder = new_run_folder(spark, "url-ingest")
    ingest_url_lines(read_table(spark, tables_dir, URL_LINES), f"{folder}/edges", f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/edges").select("file", "src", "dst")


PARSE_URL_LINES_SQL = URL_EDGE_CTE + "SELECT file, src, dst FROM e"


def quarantine_url_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every malformed URL line with its file and reason."""
    return url_src.parse_url_lines(read_table(spark, tables_dir, URL_LINES)).quarantine


QUARANTINE_URL_LINES_SQL = f"""
SELECT file, line,
       CASE WHEN length(line) = 0 THEN 'empty'
            WHEN regexp_matches(line, '^{_WS}') THEN 'leading_whitespace' ELSE 'one_token' END AS reason
FROM url_lines WHERE NOT regexp_matches(line, '^{_TOK}+{_WS}+{_TOK}')
"""


def url_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: valid lines, malformed lines by reason, lines with extra tokens."""
    c = url_src.classify_url_lines(read_table(spark, tables_dir, URL_LINES))

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    reason = F.col("reason")
    return c.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        n(reason.isNull()).alias("valid_lines"),
        n(reason == url_src.EMPTY).alias("empty_lines"),
        n(reason == url_src.LEADING_WHITESPACE).alias("leading_whitespace_lines"),
        n(reason == url_src.ONE_TOKEN).alias("one_token_lines"),
        n(F.col("extra_tokens")).alias("extra_token_lines"),
    )


URL_FILE_STATS_SQL = f"""
SELECT file, count(*) AS lines,
  count(*) FILTER (WHERE regexp_matches(line, '^{_TOK}+{_WS}+{_TOK}')) AS valid_lines,
  count(*) FILTER (WHERE length(line) = 0) AS empty_lines,
  count(*) FILTER (WHERE regexp_matches(line, '^{_WS}')) AS leading_whitespace_lines,
  count(*) FILTER (WHERE length(line) > 0 AND NOT regexp_matches(line, '^{_WS}')
                   AND NOT regexp_matches(line, '^{_TOK}+{_WS}+{_TOK}')) AS one_token_lines,
  count(*) FILTER (WHERE regexp_matches(line, '^{_TOK}+{_WS}+{_TOK}+{_WS}+{_TOK}')) AS extra_token_lines
FROM url_lines GROUP BY file
"""


def url_graph_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: lines, valid lines, distinct links, self-links and node roles."""
    c = url_src.classify_url_lines(read_table(spark, tables_dir, URL_LINES).select("line"))
    edges = c.where(F.col("reason").isNull()).select("src", "dst")
    pairs = graph.edge_counts(edges)
    flags = graph.node_flags(edges)
    a, b = F.col("a"), F.col("b")
    return graph.tagged_counts(
        {
            "line": c.select(F.col("reason").isNull().alias("a"), F.lit(False).alias("b")),
            "pair": pairs.select((F.col("src") == F.col("dst")).alias("a"), F.lit(False).alias("b")),
            "node": flags.select(F.col("is_source").alias("a"), F.col("is_target").alias("b")),
        },
        {
            "lines": ("line", None),
            "valid_lines": ("line", a),
            "distinct_edges": ("pair", None),
            "self_loop_edges": ("pair", a),
            "nodes": ("node", None),
            "sources": ("node", a),
            "source_only": ("node", a & ~b),
            "dangling": ("node", ~a),
        },
    )


URL_GRAPH_SUMMARY_SQL = URL_EDGE_CTE + """
, flags AS (SELECT id, bool_or(s) AS is_source, bool_or(t) AS is_target FROM (
    SELECT src AS id, true AS s, false AS t FROM e UNION ALL SELECT dst, false, true FROM e) GROUP BY id)
SELECT (SELECT count(*) FROM url_lines) AS lines, (SELECT count(*) FROM e) AS valid_lines,
       (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM e)) AS distinct_edges,
       (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM e WHERE src = dst)) AS self_loop_edges,
       (SELECT count(*) FROM flags) AS nodes,
       (SELECT count(*) FILTER (WHERE is_source) FROM flags) AS sources,
       (SELECT count(*) FILTER (WHERE is_source AND NOT is_target) FROM flags) AS source_only,
       (SELECT count(*) FILTER (WHERE NOT is_source) FROM flags) AS dangling
"""


def host_edges(edges: DataFrame) -> DataFrame:
    """``src_host, dst_host, src, dst`` for URL edges whose both ends have a host."""
    hosts = edges.select(url_host("src").alias("src_host"), url_host("dst").alias("dst_host"), "src", "dst")
    return hosts.where(F.col("src_host").isNotNull() & F.col("dst_host").isNotNull())


def host_link_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host pair: distinct URL links and lines between them."""
    per_link = host_edges(url_edges(spark, tables_dir)).groupBy("src_host", "dst_host", "src", "dst").count()
    return per_link.groupBy("src_host", "dst_host").agg(
        F.count(F.lit(1)).alias("links"), F.sum("count").alias("lines")
    )


HOST_LINK_COUNTS_SQL = URL_EDGE_CTE + f"""
, h AS (SELECT {HOST_SQL_TEMPLATE.format(u='src')} AS src_host, {HOST_SQL_TEMPLATE.format(u='dst')} AS dst_host,
               src, dst FROM e)
SELECT src_host, dst_host, count(DISTINCT (src, dst)) AS links, count(*) AS lines
FROM h WHERE src_host IS NOT NULL AND dst_host IS NOT NULL GROUP BY src_host, dst_host
"""


def rank_host_graph(spark: SparkSession, tables_dir: str, steps: int = 10) -> DataFrame:
    """Hosts ranked by the distinct links between different hosts (retain rule)."""
    hosts = host_edges(url_edges(spark, tables_dir))
    links = hosts.where(F.col("src_host") != F.col("dst_host")).select(
        F.col("src_host").alias("src"), F.col("dst_host").alias("dst")
    ).distinct()
    return ranking.rank(links, steps, rule=ranking.RETAIN).select(F.col("id").alias("host"), "rank")


def url_ranks(spark: SparkSession, tables_dir: str, steps: int = 10) -> DataFrame:
    """URL ranks under the prune rule: ``id, rank``."""
    return ranking.rank(url_edges(spark, tables_dir), steps, rule=ranking.PRUNE)


def merge_spellings(edges: DataFrame, steps: int = 10) -> DataFrame:
    """``url, spellings, rank`` of every merged form of the URLs in ``edges (src, dst)``.

    ``spellings`` counts the URLs as written that share the form. Ranks follow the
    prune rule over merged forms; a form that the rule no longer ranks has none.
    """
    written = edges.select(F.explode(F.array("src", "dst")).alias("written")).distinct()
    forms = written.groupBy(merged_url("written").alias("url")).agg(F.count(F.lit(1)).alias("spellings"))
    links = edges.select("src", "dst").distinct().select(merged_url("src").alias("src"), merged_url("dst").alias("dst"))
    ranks = ranking.rank(links, steps, rule=ranking.PRUNE)
    return forms.join(ranks.withColumnRenamed("id", "url"), "url", "left").select("url", "spellings", "rank")


def merge_url_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs with their duplicate spellings merged, and the rank of each merged page."""
    return merge_spellings(url_edges(spark, tables_dir))


def rank_by_host(spark: SparkSession, tables_dir: str, steps: int = 10) -> DataFrame:
    """Per host: ranked URLs, their rank total and the largest rank."""
    ranks = url_ranks(spark, tables_dir, steps).withColumn("host", url_host("id"))
    return (
        ranks.where(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("pages"), F.sum("rank").alias("rank_sum"), F.max("rank").alias("max_rank"))
    )


def host_rank_share(spark: SparkSession, tables_dir: str, steps: int = 10) -> DataFrame:
    """Per host: its share of all URL rank (prune rule) beside its share of
    all valid URL lines (counted by source host), and the ratio of the two.

    A host whose rank share is many times its line share draws rank out of
    proportion to what it publishes, which is how link farms show up. The two
    totals are scalar subqueries, so no row reaches the driver.
    """
    ranks = url_ranks(spark, tables_dir, steps).select(url_host("id").alias("host"), "rank")
    rank_per_host = ranks.where(F.col("host").isNotNull()).groupBy("host").agg(F.sum("rank").alias("rank_sum"))
    sources = url_edges(spark, tables_dir).select(url_host("src").alias("host"))
    lines_per_host = sources.where(F.col("host").isNotNull()).groupBy("host").agg(F.count(F.lit(1)).alias("lines"))
    total_rank = rank_per_host.select(F.sum("rank_sum")).scalar()
    total_lines = lines_per_host.select(F.sum("lines")).scalar()
    both = rank_per_host.join(lines_per_host, "host", "full").select(
        "host",
        F.coalesce("rank_sum", F.lit(0.0)).alias("rank_sum"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
    )
    rank_share = F.col("rank_sum") / total_rank
    line_share = F.col("lines") / total_lines
    return both.select(
        "host",
        "rank_sum",
        "lines",
        rank_share.alias("rank_share"),
        line_share.alias("line_share"),
        F.when(F.col("lines") > 0, rank_share / line_share).alias("share_ratio"),
    )


def top_ranked_urls(spark: SparkSession, tables_dir: str, steps: int = 10, k: int = 100) -> DataFrame:
    """The ``k`` highest-ranked URLs (prune rule), ties by URL."""
    from linkrank.plans.rank_reports import top_ranked

    return top_ranked(url_ranks(spark, tables_dir, steps), k)


@dataclass
class UrlReport:
    """Outcome of :func:`url_rank_report_job`."""

    report: DataFrame
    malformed_lines: int


def url_rank_report_job(
    lines: DataFrame, report_path: str, quarantine_path: str, steps: int = 10
) -> UrlReport:
    """Rank URLs from whitespace lines under the prune rule and write one text
    line per ranked URL, ``<url> has rank: <rank>.``.

    Malformed lines are written to ``quarantine_path`` and counted. A negative
    step count is an error; zero gives the starting ranks.
    """
    if steps < 0:
        raise ValueError("the number of steps must not be negative")
    spark = lines.sparkSession
    require_absent(spark, report_path)
    require_absent(spark, quarantine_path)
    parsed = url_src.parse_url_lines(lines)
    parsed.quarantine.write.mode("errorifexists").parquet(quarantine_path)
    malformed = spark.read.parquet(quarantine_path).count()
    ranks = ranking.rank(parsed.rows.select("src", "dst"), steps, rule=ranking.PRUNE)
    report = ranks.select("id", "rank", report_line("id", "rank").alias("line"))
    report.select("line").write.mode("errorifexists").text(report_path)
    return UrlReport(report, malformed)


def url_rank_report_files(
    spark: SparkSession, input_path: str, report_path: str, quarantine_path: str, steps: int = 10
) -> UrlReport:
    """:func:`url_rank_report_job` over the text files at ``input_path``."""
    return url_rank_report_job(read_text_lines(spark, input_path), report_path, quarantine_path, steps)


def rank_url_lines_report(spark: SparkSession, tables_dir: str, steps: int = 10) -> DataFrame:
    """The URL rank report over the URL-line table, written as text."""
    folder = new_run_folder(spark, "url-report")
    result = url_rank_report_job(read_table(spark, tables_dir, URL_LINES), f"{folder}/report", f"{folder}/quarantine", steps)
    return result.report
