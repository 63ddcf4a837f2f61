"""Bounded-memory estimates over link data, all built on Spark's own sketches.

* the distinct count of the whole graph uses HyperLogLog++
  (``approx_count_distinct``): each task keeps one fixed-size register array
  and only those arrays are shuffled;
* per-source distinct counts use Theta sketches (``theta_sketch_agg``): a
  sketch keeps exact hashes until it holds its nominal number of entries, so
  the many small groups are counted exactly and stay small, while a hub's
  sketch stops growing at the nominal size (relative error about
  ``1 / sqrt(2 ** lg_entries)``);
* heavy targets use the frequent-items summary of Karp et al.
  (``DataFrame.freqItems``): at most ``1 / support`` counters per task, and
  its candidate list is therefore bounded, so it can be broadcast to count the
  candidates exactly in a second pass;
* rank quantiles use the Greenwald-Khanna summary behind
  ``percentile_approx``, which returns values that occur in the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_RSD = 0.01
#: Smallest support that the frequent-items summary takes.
MIN_SUPPORT = 1e-4


def approx_distinct_pages(edges: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """One row ``pages_estimate``: distinct ids among sources and targets."""
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ids.agg(F.approx_count_distinct("id", rsd).cast("double").alias("pages_estimate"))


DEFAULT_LG_ENTRIES = 14


def approx_distinct_targets(edges: DataFrame, lg_entries: int = DEFAULT_LG_ENTRIES) -> DataFrame:
    """Per source, ``distinct_targets_estimate`` from one Theta sketch per source."""
    sketches = edges.groupBy(F.col("src").alias("id")).agg(F.theta_sketch_agg("dst", lg_entries).alias("sketch"))
    return sketches.select("id", F.theta_sketch_estimate("sketch").cast("double").alias("distinct_targets_estimate"))


def heavy_targets(edges: DataFrame, share: float = 0.001, slack: float = 0.9) -> DataFrame:
    """Targets receiving at least ``share`` of all lines: ``id, in_degree_estimate``.

    Pass 1 keeps a frequent-items summary with support ``share * slack``, which
    lists every target above that support (plus, possibly, some below it).
    Pass 2 counts those candidates exactly with a broadcast semi-join and keeps
    the ones at or above ``share``. Nothing proportional to the number of
    distinct targets is ever shuffled.
    """
    targets = edges.select(F.col("dst").alias("id"))
    support = share * slack
    if support < MIN_SUPPORT:
        raise ValueError(f"share * slack is {support:g}, below {MIN_SUPPORT:g}: the summary can't tell such targets apart")
    total = targets.count()
    if total == 0:
        return targets.select("id", F.lit(0).cast("bigint").alias("in_degree_estimate")).limit(0)
    candidates = targets.freqItems(["id"], support).select(F.explode("id_freqItems").alias("id"))
    # At most about 1 / support candidates: a bounded broadcast.
    counted = targets.join(F.broadcast(candidates), "id", "left_semi").groupBy("id").count()
    return counted.where(F.col("count") >= F.lit(share * total)).select(
        "id", F.col("count").cast("bigint").alias("in_degree_estimate")
    )


def rank_quantiles(ranks: DataFrame, quantiles: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """``quantile, rank`` for each requested quantile, from one GK summary."""
    qs = [float(q) for q in quantiles]
    values = ranks.agg(F.percentile_approx(F.col("rank").cast("double"), qs, accuracy).alias("v"))
    return values.select(F.posexplode("v").alias("i", "rank")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("quantile"), "rank"
    )
