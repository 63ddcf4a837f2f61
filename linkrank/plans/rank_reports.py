"""Ranking jobs over the colon edge lines and the typed edge table.

All of them run :mod:`linkrank.operators.ranking`; they differ in the rule,
precision, start, number of steps, and what they report. Results are read back
from the saved last step, so they stay valid after the cached links are
released.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.functions.text import crawl_day, report_line
from linkrank.operators import graph, ranking
from linkrank.session import new_run_folder, require_absent
from linkrank.sources.state_lines import parse_state_lines
from linkrank.sources.tables import (
    STATE_LINES,
    colon_edges,
    colon_edges_with_file,
    read_table,
    typed_pairs,
)

STEPS = 10
DAMPING_SWEEP = (0.80, 0.85, 0.90)


#: Ranks this close, relative to the larger, are tied: they may differ by the order of additions only.
TIE = 1e-9


def top_ranked(ranks: DataFrame, k: int) -> DataFrame:
    """``position, id, rank`` of the ``k`` highest ranks, ties by id.

    The k-th rank splits the table: everything clearly above it is in, and of the
    pages tied with it the smallest ids follow. Only those rows, ``2 k`` at most,
    are then numbered together.
    """
    last = ranks.select("rank").orderBy(F.desc("rank")).limit(k).agg(F.min("rank")).first()[0]
    rank = F.col("rank")
    low, high = (last or 0.0) * (1 - TIE), (last or 0.0) / (1 - TIE)
    tied = ranks.where((rank >= low) & (rank <= high)).orderBy("id").limit(k)
    few = ranks.where(rank > high).select("id", "rank").unionByName(tied.select("id", "rank"))
    order = Window.orderBy(F.desc("rank"), "id")
    apart = F.coalesce(rank < F.lag("rank").over(order) * (1 - TIE), F.lit(False))
    few = few.withColumn("apart", apart.cast("int")).withColumn("tie", F.sum("apart").over(order))
    return graph.top_k(few, [F.col("tie"), F.col("id")], k).drop("apart", "tie")


def rank_retain_edges(spark: SparkSession, tables_dir: str, steps: int = STEPS) -> DataFrame:
    """Every page of the colon edge lines after ``steps`` retain steps, 64-bit."""
    return ranking.rank(colon_edges(spark, tables_dir), steps, rule=ranking.RETAIN)


def rank_prune_edges(spark: SparkSession, tables_dir: str, steps: int = STEPS) -> DataFrame:
    """Pages still ranked after ``steps`` prune steps, 64-bit."""
    return ranking.rank(colon_edges(spark, tables_dir), steps, rule=ranking.PRUNE)


def rank_float32_edges(spark: SparkSession, tables_dir: str, steps: int = STEPS) -> DataFrame:
    """Retain ranks in 32-bit floats, as the single-precision state jobs compute them."""
    return ranking.rank(colon_edges(spark, tables_dir), steps, rule=ranking.RETAIN, precision=ranking.FLOAT32)


def rank_link_pairs(spark: SparkSession, tables_dir: str, steps: int = STEPS) -> DataFrame:
    """Retain ranks of the typed integer edge table; ids stay BIGINT."""
    return ranking.rank(typed_pairs(spark, tables_dir), steps, rule=ranking.RETAIN)


def _history(edges: DataFrame, steps: int, rule: str) -> DataFrame:
    g = ranking.link_graph(edges, rule)
    try:
        result = ranking.run(g, steps, keep_steps=True)
    finally:
        g.unpersist()
    return result.store.read_steps(range(0, steps + 1)).select("id", "step", F.col("rank").cast("double"))


def rank_history(spark: SparkSession, tables_dir: str, steps: int = STEPS) -> DataFrame:
    """Each page's retain rank after every step 0..``steps``: ``id, step, rank``."""
    return _history(colon_edges(spark, tables_dir), steps, ranking.RETAIN)


def rank_step_totals(spark: SparkSession, tables_dir: str, steps: int = STEPS) -> DataFrame:
    """Per rule and step: pages ranked, their rank total and the largest rank.

    A step at which no page is ranked still has a row, with zero pages.
    """
    edges = colon_edges(spark, tables_dir)
    totals = None
    for rule in (ranking.RETAIN, ranking.PRUNE):
        t = (
            _history(edges, steps, rule)
            .groupBy("step")
            .agg(F.count(F.lit(1)).alias("nodes"), F.sum("rank").alias("rank_sum"), F.max("rank").alias("max_rank"))
            .withColumn("semantics", F.lit(rule))
        )
        totals = t if totals is None else totals.unionByName(t)
    grid = spark.range(0, steps + 1).select(F.col("id").cast("int").alias("step")).select(
        F.explode(F.array(F.lit(ranking.RETAIN), F.lit(ranking.PRUNE))).alias("semantics"), "step"
    )
    # Both sides hold one row per (rule, step): at most 2 * (steps + 1) rows.
    return grid.join(F.broadcast(totals), ["semantics", "step"], "left").select(
        "semantics",
        "step",
        F.coalesce("nodes", F.lit(0)).cast("bigint").alias("nodes"),
        "rank_sum",
        "max_rank",
    )


def compare_semantics(spark: SparkSession, tables_dir: str, steps: int = STEPS) -> DataFrame:
    """Retain and prune ranks side by side for every page, with their difference."""
    edges = colon_edges(spark, tables_dir)
    retain = ranking.rank(edges, steps, rule=ranking.RETAIN).withColumnRenamed("rank", "retain_rank")
    prune = ranking.rank(edges, steps, rule=ranking.PRUNE).withColumnRenamed("rank", "prune_rank")
    both = retain.join(prune, "id", "left")
    return both.select("id", "retain_rank", "prune_rank", (F.col("retain_rank") - F.col("prune_rank")).alias("difference"))


def top_ranked_nodes(spark: SparkSession, tables_dir: str, steps: int = STEPS, k: int = 100) -> DataFrame:
    """The ``k`` highest retain ranks, ties by id: ``position, id, rank``."""
    return top_ranked(rank_retain_edges(spark, tables_dir, steps), k)


def rank_until_stable(
    spark: SparkSession, tables_dir: str, tolerance: float = 1e-6, max_steps: int = 200
) -> DataFrame:
    """Retain ranks after the first step k >= 2 at which no rank moved by more
    than ``tolerance`` of its new value (or after ``max_steps``), with ``steps = k``."""
    g = ranking.link_graph(colon_edges(spark, tables_dir), ranking.RETAIN)
    try:
        result = ranking.run(g, max_steps, stop_when=ranking.converged(tolerance), min_steps=2)
    finally:
        g.unpersist()
    return result.ranks.select("id", "rank", F.lit(result.steps).cast("int").alias("steps"))


def write_rank_report(ranks: DataFrame, path: str) -> DataFrame:
    """Write ``<id> has rank: <rank>.`` lines for ``ranks`` to a new folder and
    return ``id, rank, line``."""
    require_absent(ranks.sparkSession, path)
    report = ranks.select("id", "rank", report_line("id", "rank").alias("line"))
    report.select("line").write.mode("errorifexists").text(path)
    return report


def rank_report_lines(spark: SparkSession, tables_dir: str, steps: int = STEPS) -> DataFrame:
    """Text report of every page's retain rank, one line per page."""
    ranks = rank_retain_edges(spark, tables_dir, steps)
    return write_rank_report(ranks, f"{new_run_folder(spark, 'rank-report')}/report")


def rank_damping_sweep(
    spark: SparkSession, tables_dir: str, dampings: tuple[float, ...] = DAMPING_SWEEP, steps: int = STEPS
) -> DataFrame:
    """Retain ranks for several damping factors from one run: ``damping, id, rank``."""
    return ranking.rank_by_damping(colon_edges(spark, tables_dir), steps, dampings)


def accepted_state_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, rank`` of the accepted rows of the saved state lines."""
    return parse_state_lines(read_table(spark, tables_dir, STATE_LINES)).rows.select("id", "rank")


def warm_start_rank(spark: SparkSession, tables_dir: str, steps: int = STEPS) -> DataFrame:
    """Retain ranks of the edge lines, each source starting from its saved rank
    (1.0 when the saved state has no accepted row for it)."""
    start = accepted_state_ranks(spark, tables_dir)
    return ranking.rank(colon_edges(spark, tables_dir), steps, rule=ranking.RETAIN, start=start)


def day_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid edges with their crawl day (from the file name): ``day, src, dst``."""
    edges = colon_edges_with_file(spark, tables_dir)
    return edges.select(crawl_day("file").alias("day"), "src", "dst").where(F.col("day").isNotNull())


def daily_rank_snapshots(spark: SparkSession, tables_dir: str, steps: int = STEPS) -> DataFrame:
    """Each crawl day's graph ranked on its own (retain rule): ``day, id, rank``.

    All days run in one pass with the day as a key of every join and grouping.
    """
    return ranking.rank(day_edges(spark, tables_dir), steps, rule=ranking.RETAIN, keys=("day",))


def rank_changes(snapshots: DataFrame) -> DataFrame:
    """Day-over-day change of each page's rank between consecutive snapshot days.

    For each day but the first, pages ranked on it or on the previous day get
    ``rank``, ``previous_rank`` and ``change`` (null where either is missing).
    """
    days = snapshots.select("day").distinct()
    # One row per crawl day: a calendar-bounded table.
    pairs = days.withColumn("previous_day", F.lag("day").over(Window.orderBy("day"))).where(
        F.col("previous_day").isNotNull()
    )
    current = snapshots.join(F.broadcast(pairs), "day").select("day", "id", "rank")
    before = (
        snapshots.withColumnRenamed("day", "previous_day")
        .join(F.broadcast(pairs), "previous_day")
        .select("day", "id", F.col("rank").alias("previous_rank"))
    )
    both = current.join(before, ["day", "id"], "full")
    return both.select(
        "day", "id", "rank", "previous_rank", (F.col("rank") - F.col("previous_rank")).alias("change")
    )


def rank_changes_between_days(spark: SparkSession, tables_dir: str, steps: int = STEPS) -> DataFrame:
    """Rank change of every page between consecutive crawl-day snapshots."""
    return rank_changes(daily_rank_snapshots(spark, tables_dir, steps))



def rank_top_movers(spark: SparkSession, tables_dir: str, steps: int = STEPS, k: int = 100) -> DataFrame:
    """The ``k`` pages whose retain rank moved most between the last two crawl
    days, among pages ranked on both: ``position, id, previous_rank, rank,
    change``, largest ``|change|`` first, ties by id.

    Sudden jumps flag link spam or a broken crawl. Only the two days compared
    are ranked; the days are found with scalar subqueries, and the top ``k``
    is taken per partition before merging.
    """
    edges = day_edges(spark, tables_dir)
    last = edges.select(F.max("day")).scalar()
    before = edges.where(F.col("day") < last).select(F.max("day")).scalar()
    two_days = edges.where((F.col("day") == last) | (F.col("day") == before))
    ranks = ranking.rank(two_days, steps, rule=ranking.RETAIN, keys=("day",))
    now = ranks.where(F.col("day") == last).select("id", "rank")
    then = ranks.where(F.col("day") == before).select("id", F.col("rank").alias("previous_rank"))
    moved = now.join(then, "id").select("id", "previous_rank", "rank", (F.col("rank") - F.col("previous_rank")).alias("change"))
    return graph.top_k(moved, [F.abs(F.col("change")).desc(), F.col("id").asc()], k)


# --- the same results in plain SQL ----------------------------------------------


def unrolled_rank_sql(
    edges_cte: str, steps: int, rule: str = ranking.RETAIN, precision: str = ranking.DOUBLE,
    keys: tuple[str, ...] = (), damping: str = "0.85", base: str = "0.15", start: str | None = None,
) -> str:
    """SQL text of ``steps`` ranking steps as one CTE per step, over a CTE ``e``
    of edges (``keys..., src, dst`` per line) defined by ``edges_cte``.

    ``start`` optionally names a relation ``id, rank`` of starting ranks.
    """
    k = "".join(f"{c}, " for c in keys)
    on = "".join(f"l.{c} = r.{c} AND " for c in keys)
    if rule == ranking.RETAIN:
        links = f"SELECT {k}src, dst, count(*) AS copies FROM e GROUP BY {k}src, dst"
    else:
        links = f"SELECT DISTINCT {k}src, dst, 1 AS copies FROM e"
    parts = [
        edges_cte,
        f", l0 AS ({links})",
        f", d AS (SELECT {k}src, sum(copies) AS deg FROM l0 GROUP BY {k}src)",
        f", l AS (SELECT l0.*, d.deg FROM l0 JOIN d USING ({k}src))",
    ]
    rank_type = "FLOAT" if precision == ranking.FLOAT32 else "DOUBLE"
    if start:
        parts.append(
            f", r0 AS (SELECT {''.join(f'd.{c}, ' for c in keys)}d.src AS id, "
            f"CAST(coalesce(s.rank, 1) AS {rank_type}) AS rank FROM d LEFT JOIN {start} s ON s.id = d.src)"
        )
    else:
        parts.append(f", r0 AS (SELECT {k}src AS id, CAST(1 AS {rank_type}) AS rank FROM d)")
    for i in range(1, steps + 1):
        if precision == ranking.FLOAT32:
            share = "CAST(CAST(CAST(r.rank AS DOUBLE) / l.deg AS FLOAT) AS DOUBLE) * l.copies"
            update = (
                f"CAST(sum(c) AS FLOAT) * CAST({damping} AS FLOAT) + (CAST(1 AS FLOAT) - CAST({damping} AS FLOAT))"
            )
        else:
            share = "r.rank / l.deg * l.copies"
            update = f"{base} + {damping} * sum(c)"
        keep = f" UNION ALL SELECT {k}id, 0 FROM r{i - 1}" if rule == ranking.RETAIN else ""
        lk = "".join(f"l.{c}, " for c in keys)
        parts.append(
            f", r{i} AS (SELECT {k}id, {update} AS rank FROM ("
            f"SELECT {lk}l.dst AS id, {share} AS c FROM l JOIN r{i - 1} r ON {on}r.id = l.src{keep}"
            f") GROUP BY {k}id)"
        )
    parts.append(f"SELECT {k}id, rank FROM r{steps}")
    return "\n".join(parts)


EDGE_LINES_CTE = """
WITH split AS (SELECT file, line, strpos(line, ':') AS p FROM edge_lines),
e AS (SELECT file, substr(line, 1, p - 1) AS src, substr(line, p + 1) AS dst
      FROM split WHERE p > 1 AND p < length(line))
"""

RANK_RETAIN_EDGES_SQL = unrolled_rank_sql(EDGE_LINES_CTE, STEPS, ranking.RETAIN)
RANK_PRUNE_EDGES_SQL = unrolled_rank_sql(EDGE_LINES_CTE, STEPS, ranking.PRUNE)
RANK_FLOAT32_EDGES_SQL = unrolled_rank_sql(EDGE_LINES_CTE, STEPS, ranking.RETAIN, ranking.FLOAT32)
RANK_LINK_PAIRS_SQL = unrolled_rank_sql(
    "WITH e AS (SELECT src, dst FROM link_pairs WHERE src IS NOT NULL AND dst IS NOT NULL)", STEPS
)
DAILY_RANK_SNAPSHOTS_SQL = unrolled_rank_sql(
    """
WITH split AS (SELECT file, line, strpos(line, ':') AS p FROM edge_lines),
e AS (SELECT CAST(regexp_extract(file, 'day=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS day,
             substr(line, 1, p - 1) AS src, substr(line, p + 1) AS dst
      FROM split WHERE p > 1 AND p < length(line))
""",
    STEPS,
    keys=("day",),
)
COMPARE_SEMANTICS_SQL = f"""
SELECT a.id, a.rank AS retain_rank, b.rank AS prune_rank, a.rank - b.rank AS difference
FROM ({RANK_RETAIN_EDGES_SQL}) a LEFT JOIN ({RANK_PRUNE_EDGES_SQL}) b ON a.id = b.id
"""


def random_walk_rank(spark: SparkSession, tables_dir: str, steps: int = STEPS, surfers: int = 64) -> DataFrame:
    """Retain ranks of the edge lines estimated by simulated random surfers
    (``surfers`` per page) instead of exact iteration: ``id, rank``."""
    from linkrank.operators import walks

    return walks.estimate_ranks(colon_edges(spark, tables_dir), steps, surfers)
