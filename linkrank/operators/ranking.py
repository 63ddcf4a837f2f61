"""Fixed-step damped ranking over a directed link graph.

Two rules are supported, both un-normalised (ranks do not sum to one, and the
rank of pages without out-links is not redistributed):

* ``retain``: every line is a link, so a repeated line acts as a weight, and
  ``deg(u)`` counts u's lines. From step 1 on, every page that is a source or a
  target is ranked; a page nothing feeds keeps ``1 - d``.
* ``prune``: links are the distinct ``(src, dst)`` pairs and ``deg(u)`` counts
  distinct targets. Each step ranks exactly the targets of currently ranked
  pages, so pages without in-links vanish after step 1 and pages fed only by
  vanished pages vanish next.

Both start with every source at 1.0 and apply
``r'(v) = (1 - d) + d * sum(r(u) * copies(u, v) / deg(u))``.

How it runs on Spark
--------------------
* Links are collapsed to ``(src, dst, copies, deg)`` once, cached, and hash
  partitioned by source, so a step joins them to the ranks without moving a
  single link: only the ranks (one row per page) and the partial sums travel.
* A hub -- a source with more link rows than an average partition -- would put
  all of its links in one task. Such sources are split off and their links kept
  evenly spread; their ranks reach those links by broadcast. The hub threshold
  guarantees at most ``max_hubs`` hubs, so that broadcast has a proven bound.
* Per-target sums use partial aggregation, so popular targets are summed
  map-side before the shuffle.
* Each step is written as a Parquet table (see :mod:`linkrank.operators.steps`)
  in the session's checkpoint folder or a folder the caller names, which cuts
  the lineage, bounds the plan size, survives lost executors and lets a stopped
  run resume.
* Optional ``keys`` columns (a crawl day, a damping factor) rank many
  independent graphs in one pass; every join and grouping includes them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.steps import StepStore
from linkrank.session import new_run_folder

RETAIN = "retain"
PRUNE = "prune"
DOUBLE = "double"
FLOAT32 = "float32"

DEFAULT_DAMPING = 0.85
DEFAULT_MAX_HUBS = 10_000


@dataclass
class LinkGraph:
    """Cached link tables of one graph (or one graph per key value)."""

    rule: str
    keys: tuple[str, ...]
    cold: DataFrame
    hot: DataFrame | None
    hubs: DataFrame | None
    degrees: DataFrame
    hub_threshold: int
    hub_count: int
    _cached: list[DataFrame] = field(default_factory=list)

    def sources(self) -> DataFrame:
        """``keys..., id``: every page with an out-link."""
        return self.degrees.select(*self.keys, F.col("src").alias("id"))

    def unpersist(self) -> None:
        for df in self._cached:
            df.unpersist()
        self._cached.clear()


def _num_partitions(edges: DataFrame) -> int:
    return int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def link_graph(
    edges: DataFrame,
    rule: str = RETAIN,
    keys: Sequence[str] = (),
    num_partitions: int | None = None,
    hub_rows: int | None = None,
    max_hubs: int = DEFAULT_MAX_HUBS,
) -> LinkGraph:
    """Build and cache the link tables of ``edges`` (``keys..., src, dst`` per
    line, or with a ``copies`` column) for ``rule``.

    ``hub_rows`` overrides the automatic hub threshold; the threshold is never
    set so low that more than ``max_hubs`` sources become hubs.
    """
    if rule not in (RETAIN, PRUNE):
        raise ValueError("rule must be 'retain' or 'prune'")
    keys = tuple(keys)
    n = num_partitions or _num_partitions(edges)
    joined = [*keys, "src"]
    edges = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    if rule == RETAIN:
        weight = F.sum("copies") if "copies" in edges.columns else F.count(F.lit(1))
        links = edges.groupBy(*keys, "src", "dst").agg(weight.cast("bigint").alias("copies"))
    else:
        links = edges.select(*keys, "src", "dst").distinct().withColumn("copies", F.lit(1).cast("bigint"))
    links = links.persist(StorageLevel.MEMORY_AND_DISK)
    degrees = (
        links.groupBy(*joined)
        .agg(F.sum("copies").alias("deg"), F.count(F.lit(1)).alias("link_rows"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    total = degrees.agg(F.sum("link_rows")).first()[0] or 0
    threshold = hub_rows if hub_rows is not None else max(math.ceil(total / n), 1)
    threshold = max(threshold, math.ceil(total / max_hubs))
    hubs = degrees.where(F.col("link_rows") > threshold).select(*joined, "deg")
    hub_count = hubs.count()
    cached = [degrees]
    if hub_count:
        hubs = hubs.persist(StorageLevel.MEMORY_AND_DISK)
        cold_links = links.join(F.broadcast(hubs.select(*joined)), joined, "left_anti")
        hot = (
            links.join(F.broadcast(hubs), joined)
            .select(*keys, "src", "dst", "copies", "deg")
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        cached += [hubs, hot]
    else:
        hubs = None
        hot = None
        cold_links = links
    cold = (
        cold_links.repartition(n, *joined)
        .join(degrees.select(*joined, "deg"), joined)
        .select(*keys, "src", "dst", "copies", "deg")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    cached.append(cold)
    cold.count()
    if hot is not None:
        hot.count()
    links.unpersist()
    return LinkGraph(rule, keys, cold, hot, hubs, degrees, threshold, hub_count, cached)


def _base_and_damping(damping: float | str, precision: str) -> tuple[Column, Column]:
    """``(1 - d, d)`` as columns; ``damping`` is a number or a key column name.

    In 64-bit, ``1 - d`` is computed exactly in decimal (0.15, not
    0.15000000000000002). In 32-bit it is the float subtraction ``1f - d``
    (0.14999998 for 0.85), as single-precision jobs compute it.
    """
    if precision == FLOAT32:
        d = F.col(damping).cast("float") if isinstance(damping, str) else F.lit(damping).cast("float")
        return F.lit(1.0).cast("float") - d, d
    if isinstance(damping, str):
        dec = "decimal(38,18)"
        base = (F.lit(1).cast(dec) - F.col(damping).cast(dec)).cast("double")
        return base, F.col(damping).cast("double")
    base = float(Decimal(1) - Decimal(repr(float(damping))))
    return F.lit(base), F.lit(float(damping))


def initial_ranks(graph: LinkGraph, precision: str = DOUBLE) -> DataFrame:
    """Every source at 1.0: ``keys..., id, rank``."""
    rank_type = "float" if precision == FLOAT32 else "double"
    return graph.sources().withColumn("rank", F.lit(1.0).cast(rank_type))


def warm_ranks(graph: LinkGraph, start: DataFrame, precision: str = DOUBLE) -> DataFrame:
    """Sources start at their rank in ``start`` (``keys..., id, rank``), else 1.0.
    Rows of ``start`` for pages that are not sources are ignored."""
    rank_type = "float" if precision == FLOAT32 else "double"
    known = start.select(*graph.keys, "id", F.col("rank").cast(rank_type).alias("_start"))
    return (
        graph.sources()
        .join(known, [*graph.keys, "id"], "left")
        .select(*graph.keys, "id", F.coalesce("_start", F.lit(1.0).cast(rank_type)).alias("rank"))
    )


def attach_ranks(graph: LinkGraph, ranks: DataFrame) -> DataFrame:
    """``keys..., src, dst, copies, deg, rank``: every link of a ranked source
    with that source's rank. Unranked sources drop out (inner join).

    The cached link table is already hash-partitioned by source, so only the
    ranks are shuffled; hub links get their few ranks by broadcast.
    """
    keys = list(graph.keys)
    joined = [*keys, "src"]
    r = ranks.select(*keys, F.col("id").alias("src"), "rank")
    cols = [*keys, "src", "dst", "copies", "deg", "rank"]
    out = graph.cold.join(r.hint("shuffle_hash"), joined).select(*cols)
    if graph.hot is not None:
        hub_ranks = r.join(F.broadcast(graph.hubs.select(*joined)), joined, "left_semi")
        out = out.unionByName(graph.hot.join(F.broadcast(hub_ranks), joined).select(*cols))
    return out


def contributions(graph: LinkGraph, ranks: DataFrame, precision: str = DOUBLE) -> DataFrame:
    """``keys..., id, contribution``: rank sent along every link, one row per
    link, ``rank * copies / deg`` (in 32-bit each line's share is rounded to
    float before the copies are added up)."""
    if precision == FLOAT32:
        share = (F.col("rank") / F.col("deg")).cast("float").cast("double") * F.col("copies")
    else:
        share = F.col("rank") / F.col("deg") * F.col("copies")
    return attach_ranks(graph, ranks).select(*graph.keys, F.col("dst").alias("id"), share.alias("contribution"))


def keep_sources(graph: LinkGraph, contribs: DataFrame) -> DataFrame:
    """Contributions plus a zero one for every source, so that under retain a
    source nothing links to is still ranked (with ``1 - d``)."""
    return contribs.unionByName(graph.sources().withColumn("contribution", F.lit(0.0)))


def sum_contributions(contribs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``keys..., id, total`` per target; partial sums are taken map-side."""
    return contribs.groupBy(*keys, "id").agg(F.sum("contribution").alias("total"))


def apply_damping(totals: DataFrame, damping: float | str = DEFAULT_DAMPING, precision: str = DOUBLE) -> Column:
    """The new rank from a page's incoming ``total``: ``(1 - d) + d * total``."""
    base, d = _base_and_damping(damping, precision)
    if precision == FLOAT32:
        return F.col("total").cast("float") * d + base
    return base + d * F.col("total")


def step(
    graph: LinkGraph,
    ranks: DataFrame,
    damping: float | str = DEFAULT_DAMPING,
    precision: str = DOUBLE,
    with_previous: bool = False,
) -> DataFrame:
    """One step: ``keys..., id, rank`` (and ``previous_rank`` on request).

    Under retain, every source joins the sum with a zero contribution (from
    the cached degree table), so sources nothing links to stay ranked. The
    previous ranks are read once, so a chain of lazy steps grows linearly.
    """
    keys = list(graph.keys)
    c = contributions(graph, ranks, precision)
    if graph.rule == RETAIN:
        c = keep_sources(graph, c)
    totals = sum_contributions(c, keys)
    if with_previous:
        prev = ranks.select(*keys, "id", F.col("rank").cast("double").alias("previous_rank"))
        totals = totals.join(prev, [*keys, "id"], "left")
    rank_col = apply_damping(totals, damping, precision).alias("rank")
    cols = [*keys, "id", rank_col]
    if with_previous:
        cols.append("previous_rank")
    return totals.select(*cols)


@dataclass
class RankRun:
    """Result of :func:`run`: the final ranks and where each step was saved."""

    ranks: DataFrame
    steps: int
    store: StepStore


DEFAULT_SAVE_EVERY = 5


def _settings(graph: LinkGraph, damping: float | str, precision: str, start: DataFrame | None) -> str:
    """What the steps of a run depend on, with checksums of its links and starting ranks."""

    def checksum(df: DataFrame | None, *cols: str) -> int:
        if df is None:
            return 0
        return int(df.agg(F.sum(F.xxhash64(*cols).cast("decimal(38,0)"))).first()[0] or 0)

    links = sum(checksum(part, *graph.keys, "src", "dst", "copies") for part in (graph.cold, graph.hot))
    first = checksum(start, *graph.keys, "id", "rank")
    return f"rule={graph.rule} damping={damping} precision={precision} links={links} start={first}"


def run(
    graph: LinkGraph,
    iterations: int,
    damping: float | str = DEFAULT_DAMPING,
    precision: str = DOUBLE,
    start: DataFrame | None = None,
    folder: str | None = None,
    keep_steps: bool = False,
    stop_when: Callable[[DataFrame, int], bool] | None = None,
    min_steps: int = 0,
    save_every: int = DEFAULT_SAVE_EVERY,
) -> RankRun:
    """Run ``iterations`` steps from ``start`` (default: sources at 1.0).

    With a ``folder``, every step is saved there and an existing complete step
    is reused, so calling again with the same folder resumes a stopped run;
    ``keep_steps`` also saves every step. Otherwise steps run in a new folder
    of the session's checkpoint folder, saved every ``save_every`` steps (and
    at the end) to cut the lineage; in between, steps stay lazy and run as one
    job. A graph with hubs saves every step, since its steps read the ranks
    twice. ``stop_when(df, k)`` receives step ``k`` (with ``previous_rank``)
    and may end the run early once ``k >= min_steps``.
    """
    if iterations < 0:
        raise ValueError("the number of steps must not be negative")
    spark = graph.cold.sparkSession
    store = StepStore(spark, folder or new_run_folder(spark, "rank"))
    every_step = folder is not None or keep_steps or stop_when is not None or graph.hot is not None
    if folder is not None:
        store.claim(_settings(graph, damping, precision, start))
    interval = 1 if every_step else max(1, save_every)
    first = store.last_complete_step(iterations) if folder is not None else None
    if first is None:
        ranks0 = (start if start is not None else initial_ranks(graph, precision)).select(*graph.keys, "id", "rank")
        first = 0
        if every_step or start is not None or iterations == 0:
            store.write(0, ranks0)
            ranks = store.read(0).select(*graph.keys, "id", "rank")
        else:
            # A scratch run starts from the cached degree table; step 0 is not saved.
            ranks = ranks0
    else:
        ranks = store.read(first).select(*graph.keys, "id", "rank")
    saved = first
    done = first
    for k in range(first + 1, iterations + 1):
        nxt = step(graph, ranks, damping, precision, with_previous=stop_when is not None)
        done = k
        if k - saved < interval and k < iterations:
            ranks = nxt
            continue
        store.write(k, nxt)
        full = store.read(k)
        if folder is None and not keep_steps:
            store.drop_own(saved)
        saved = k
        ranks = full.select(*graph.keys, "id", "rank")
        if stop_when is not None and k >= min_steps and stop_when(full, k):
            break
    return RankRun(ranks, done, store)


def rank(
    edges: DataFrame,
    iterations: int,
    rule: str = RETAIN,
    damping: float | str = DEFAULT_DAMPING,
    precision: str = DOUBLE,
    keys: Sequence[str] = (),
    start: DataFrame | None = None,
) -> DataFrame:
    """Ranks after ``iterations`` steps: ``keys..., id, rank``.

    ``edges`` holds one row per link line (``keys..., src, dst``). ``start``
    optionally gives sources a starting rank other than 1.0. Zero steps give
    the starting ranks; a negative count is an error.
    """
    if iterations < 0:
        raise ValueError("the number of steps must not be negative")
    graph = link_graph(edges, rule, keys)
    first = warm_ranks(graph, start, precision) if start is not None else None
    try:
        return run(graph, iterations, damping, precision, start=first).ranks
    finally:
        # The result is read back from the saved last step, not from the cache.
        graph.unpersist()


def rank_by_damping(edges: DataFrame, iterations: int, dampings: Sequence[float]) -> DataFrame:
    """Retain ranks after ``iterations`` steps for every factor: ``damping, id, rank``.

    The links are followed once, without damping. What reaches a page after ``j``
    steps counts ``(1 - d) * d**j`` in its rank for the factor ``d``, and ``d**j``
    in the last step, so all factors are weighted sums of the same steps.
    """
    graph = link_graph(edges, RETAIN)
    try:
        store = run(graph, iterations, damping=1.0, keep_steps=True).store
    finally:
        graph.unpersist()
    # Step 0 holds sources only. The base rank that it stands for is added to every page instead.
    steps = store.read_steps(range(min(1, iterations), iterations + 1))
    last = F.col("step") == iterations
    ranks = []
    for d in dict.fromkeys(map(float, dampings)):
        base, factor = _base_and_damping(d, DOUBLE)
        reached = F.sum(F.col("rank") * F.pow(factor, F.col("step")) * F.when(last, 1.0).otherwise(base))
        ranks.append(F.struct(F.lit(d).alias("damping"), (reached + (base if iterations else 0.0)).alias("rank")))
    return steps.groupBy("id").agg(F.array(*ranks).alias("ranks")).select(F.explode("ranks").alias("r"), "id").select(
        "r.damping", "id", "r.rank")


def converged(tolerance: float = 1e-6) -> Callable[[DataFrame, int], bool]:
    """Stop test: no page's rank moved by more than ``tolerance`` times its new
    rank (a page new at this step counts as moved)."""

    def check(df: DataFrame, _k: int) -> bool:
        moved = df.where(
            F.col("previous_rank").isNull()
            | (F.abs(F.col("rank") - F.col("previous_rank")) > F.lit(tolerance) * F.abs(F.col("rank")))
        )
        return moved.limit(1).count() == 0

    return check
