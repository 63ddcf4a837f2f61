"""Sampling documents so that tokens meet target shares per source, language and topic.

Iterative proportional fitting (raking) weights the cells of the cross table
(source x language x topic) until each marginal has its target share. Every
document is then kept with its cell's calibrated probability. The choice
depends on the document's id and a seed only, so a repeated task or run keeps
the same documents. Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.tables import saved


def token_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def layout_topic(text: Column) -> Column:
    """A coarse topic by what a text holds: contact details, license notes, lists or prose."""
    return (
        F.when(text.contains("@"), "contact")
        .when(text.rlike("(?i)licen[sc]e"), "notice")
        .when(text.contains(" | "), "listing")
        .otherwise("prose")
    )


def tempered_targets(cells: DataFrame, column: str, power: float) -> DataFrame:
    """``value, target``: each value's share, in proportion to its tokens to the ``power``.

    1 keeps the shares as they are, 0 makes all values equal.
    """
    raised = cells.groupBy(F.col(column).alias("value")).agg(F.sum("tokens").alias("tokens")).where("tokens > 0").select(
        "value", F.pow("tokens", F.lit(power)).alias("raised"))
    total = raised.agg(F.sum("raised")).first()[0]
    return raised.select("value", (F.col("raised") / F.lit(total or 1.0)).alias("target"))


def given_targets(cells: DataFrame, shares: Mapping[str, float]) -> DataFrame:
    """``value, target`` from a mapping of values to shares."""
    return cells.sparkSession.createDataFrame(list(shares.items()), "value string, target double")


def raked_weights(cells: DataFrame, targets: Mapping[str, DataFrame], rounds: int) -> DataFrame:
    """``cells`` with a ``weight`` whose marginals meet the targets, summing to 1.

    A value without a target gets weight 0. The table is small (see
    ``mix_documents``), so it stays in one partition and needs no shuffle.
    """
    table = cells.coalesce(1).withColumn("weight", F.col("tokens").cast("double"))
    for column, target in targets.items():
        table = table.join(F.broadcast(target.withColumnRenamed("target", f"{column}_target")),
                           F.col(column).eqNullSafe(F.col("value")), "left").drop("value")
    for i in range(rounds):
        for column in targets:
            total = F.sum("weight").over(Window.partitionBy(column))
            share = F.coalesce(F.col(f"{column}_target"), F.lit(0.0))
            table = table.withColumn("weight", F.when(total > 0, F.col("weight") / total * share).otherwise(0.0))
        if i % 5 == 4 or i == rounds - 1:
            table = saved(table, "raked-cells").coalesce(1)
    return table.select(*cells.columns, "weight")


def mix_documents(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                  keys: Mapping[str, Column] | None = None, targets: Mapping[str, float | Mapping[str, float]],
                  keep: float = 0.5, rounds: int = 15, seed: int = 7, max_cells: int = 200_000) -> DataFrame:
    """Every row of ``docs`` as ``document`` (a struct) with its ``tokens``, keys, ``probability`` and ``kept``.

    ``keys`` names the columns to balance (any expressions over ``docs``), and
    ``targets`` gives each one shares by value, or a power for tempered shares.
    Probabilities are in proportion to target over actual tokens of the row's
    cell, at most 1, and scaled so that the kept tokens come to the share
    ``keep`` of all (or as near as the targets allow). Null keys are a value of
    their own. Null and empty texts have no tokens; they take their cell's
    probability. An empty table stays empty. Repeated rows are kept or dropped
    together. More than ``max_cells`` cells raise ``ValueError``: group rare
    values first.
    """
    keys = keys or {name: F.col(name) for name in targets}
    names = {name: f"key_{i}" for i, name in enumerate(keys)}
    rows = docs.select(
        F.struct("*").alias("document"), token_count(F.col(text_col)).alias("tokens"),
        *[column.cast("string").alias(names[name]) for name, column in keys.items()],
    )
    cells = saved(rows.groupBy(*names.values()).agg(F.sum("tokens").alias("tokens")), "mixing-cells")
    if cells.count() > max_cells:
        raise ValueError(f"over {max_cells} combinations of {', '.join(keys)}: group the rare values first")
    shares = {
        names[name]: given_targets(cells, t) if isinstance(t, Mapping) else tempered_targets(cells, names[name], t)
        for name, t in targets.items()
    }
    weights = raked_weights(cells, shares, rounds)
    # Cells are capped at probability 1 from the largest ratio down; the others share the rest of the budget.
    ratio = F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens")).otherwise(0.0)
    before = Window.orderBy(F.desc("ratio"), *names.values()).rowsBetween(Window.unboundedPreceding, -1)
    total, everything = F.sum("tokens").over(Window.partitionBy()), F.sum("weight").over(Window.partitionBy())
    scaled = weights.withColumn("ratio", ratio).select(
        "*",
        F.try_divide(keep * total - F.coalesce(F.sum("tokens").over(before), F.lit(0)),
                     everything - F.coalesce(F.sum("weight").over(before), F.lit(0.0))).alias("scale"),
    )
    fits = F.min(F.when((F.col("scale") * F.col("ratio") <= 1) & (F.col("ratio") > 0),
                        F.struct(-F.col("ratio"), "scale"))).over(Window.partitionBy())["scale"]
    chance = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.when(
        F.col("ratio") > 0, F.coalesce(fits * F.col("ratio"), F.lit(1.0))).when(F.col("tokens") == 0, F.lit(keep)).otherwise(0.0)))
    chances = saved(scaled.select(*names.values(), chance.alias("probability")), "mixing-chances")
    cell = F.broadcast(chances.select(*[F.col(n).alias(f"c_{n}") for n in names.values()], "probability"))
    same = F.lit(True)
    for n in names.values():
        same = same & F.col(n).eqNullSafe(F.col(f"c_{n}"))
    draw = F.xxhash64(F.lit(seed), F.col(f"document.{id_col}"), F.when(F.col(f"document.{id_col}").isNull(), F.col(f"document.{text_col}")))
    uniform = F.pmod(draw, F.lit(1 << 53)) / F.lit(float(1 << 53))
    return rows.join(cell, same).select(
        "document", "tokens", *[F.col(n).alias(name) for name, n in names.items()], "probability",
        (uniform < F.col("probability")).alias("kept"),
    )
