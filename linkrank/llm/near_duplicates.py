"""Near-duplicate documents by bottom-k sketches.

A document is the set of its word runs (shingles). One hash function orders all
shingles, and a document's sketch is its ``sketch_size`` smallest hashes.

1. Documents with equal sets are merged first, so exact copies cost one row.
2. Inverted lists hold, per retained hash, the documents whose sketch has it.
   Two documents whose sketches share enough hashes must also share one of the
   rarest few of each (the prefix principle), so only those enter the lists.
   Hashes of boilerplate are common and stay out of them.
3. Members of a short list are paired. In a long list, which only a large
   family of near copies fills, each member is paired with the family's most
   typical members of similar size, by how common all their runs are: versions
   that share none of their own changes are never nearer to each other than to
   the common form, and those that share a change meet in that change's list.
4. The sketch of the union estimates the similarity and drops clear misses.
5. Links are confirmed on the full sets. Every document first tries its most
   similar candidate; pairs already joined through others need no check.
6. What a long list still leaves in different components meets again through
   the rarest runs of the full sets, where no pair of the wanted similarity can
   be missed, and is confirmed likewise. How many runs follow the common one in
   the order of rarity bounds what a pair can share, so documents that have only
   boilerplate in common are not compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.tables import component_links, connected_components, join_spread, pairs_between_parts, saved, slices
from linkrank.llm.words import shingle_set

#: Flipped in stored hashes, so that their order as signed numbers is the order in which sketches are cut.
TOP_BIT = np.uint64(1 << 63)
#: Standard deviations by which a sketch may miss its expected overlap.
MARGIN = 4.75


def required_overlap(similarity: float, sketch_size: int) -> int:
    """Hashes that two full sketches share at the least, at this similarity."""
    spread = math.sqrt(sketch_size * similarity * (1 - similarity))
    return max(1, math.floor(sketch_size * similarity - MARGIN * spread))


def sketches(docs: DataFrame, words: int, sketch_size: int) -> DataFrame:
    """``id, n_shingles, digest, sketch`` of every row of ``docs (id, text)``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in slices(batches):
            sizes, digests, smallest = [], [], []
            for text in batch.column(1).to_pylist():
                values = shingle_set(text, words)
                sizes.append(len(values))
                digests.append(xxhash.xxh3_128_digest(values.tobytes()) if len(values) else None)
                smallest.append((values[:sketch_size] ^ TOP_BIT).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(smallest, pa.list_(pa.int64()))],
                ["id", "n_shingles", "digest", "sketch"],
            )

    return docs.mapInArrow(sketch, "id long, n_shingles long, digest binary, sketch array<long>")


def _prefixes(sets: DataFrame, need: Column) -> DataFrame:
    """``value, holders, reach, id, n_shingles``: the rarest shared hashes of each of ``sets (id, n_shingles, hashes)``.

    ``holders`` is the number of sets with the hash, and ``reach`` counts the
    set's shared hashes from this one on, in the order of rarity. Two sets that share at least
    ``need`` hashes of each have one of these in common.
    """
    each = sets.select("id", "n_shingles", F.explode("hashes").alias("value"))
    shared = each.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1")
    by_doc = (
        each.join(shared, "value")
        .groupBy("id", "n_shingles")
        .agg(F.array_sort(F.collect_list(F.struct("holders", "value"))).alias("held"))
        # Hashes of one document only come first in the order, and lead nowhere.
        .withColumn("take", (F.size("held") - need + 1).cast("int"))
        .where("take > 0")
    )
    rarest = F.posexplode(F.slice("held", F.lit(1), F.col("take"))).alias("place", "h")
    return by_doc.select("id", "n_shingles", F.size("held").alias("n_held"), rarest).select(
        "h.value", "h.holders", (F.col("n_held") - F.col("place")).alias("reach"), "id", "n_shingles"
    )


def _similar_size(similarity: float):
    return (F.col("x.n_shingles") >= similarity * F.col("y.n_shingles") - 1e-6) & (
        F.col("y.n_shingles") >= similarity * F.col("x.n_shingles") - 1e-6
    )


def _pairs_of_short_lists(short: DataFrame, similarity: float) -> DataFrame:
    return (
        short.alias("x").join(short.alias("y"), "value")
        .where((F.col("x.id") < F.col("y.id")) & _similar_size(similarity))
        .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()
    )


def _stars_of_long_lists(long: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Each member of a long list with the list's most typical members of similar size."""
    runs = sets.join(long.select("id").distinct(), "id", "left_semi").select("id", F.explode("hashes").alias("run"))
    common = runs.groupBy("run").agg(F.count("*").alias("n")).where("n > 1")
    typical = runs.join(common, "run").groupBy("id").agg(F.round(F.sum(F.log("n")), 6).alias("typical"))
    # Sizes in steps of one similarity: members meet the typical ones of their own and the next steps.
    step = F.round(F.log("n_shingles") / F.lit(-math.log(similarity))).cast("int")
    long = long.withColumn("step", step)
    heads = long.join(typical, "id").groupBy("value", "step").agg(
        F.max_by(F.struct("id", "n_shingles"), F.struct("typical", -F.col("id"))).alias("y")
    )
    heads = heads.select("value", F.explode(F.array(*[F.col("step") + d for d in (-1, 0, 1)])).alias("step"), "y.*")
    return (
        long.alias("x").join(heads.alias("y"), ["value", "step"])
        .where((F.col("x.id") != F.col("y.id")) & _similar_size(similarity))
        .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()
    )


def _estimated(pairs: DataFrame, reps: DataFrame, similarity: float, sketch_size: int) -> DataFrame:
    """``a, b, estimate`` of the pairs whose union sketch looks similar enough."""
    both = pairs.join(reps.select(F.col("id").alias("a"), F.col("sketch").alias("s")), "a").join(
        reps.select(F.col("id").alias("b"), F.col("sketch").alias("t")), "b"
    )
    # The smallest hashes of the union are a uniform sample of it.
    union = F.slice(F.array_sort(F.array_union("s", "t")), 1, sketch_size)
    shared = F.size(F.array_intersect(F.array_intersect("s", "t"), union))
    return both.select("a", "b", (shared / F.size(union)).alias("estimate")).where(
        F.col("estimate") >= required_overlap(similarity, sketch_size) / sketch_size
    )


def _full_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """``id, hashes``: all run hashes of the documents with these ids."""

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingle_set(text, words).view(np.int64) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["id", "hashes"])

    return docs.join(ids.hint("shuffle_hash"), "id", "left_semi").mapInArrow(full_sets, "id long, hashes array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The ``a, b`` whose full sets reach the similarity."""
    both = pairs.select("a", "b").join(sets.select(F.col("id").alias("a"), F.col("hashes").alias("s")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("hashes").alias("t")), "b"
    )
    common = F.size(F.array_intersect("s", "t"))
    percent = round(100 * similarity)
    return both.where(100 * common >= percent * (F.size("s") + F.size("t") - common)).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    similarity: float = 0.8, sketch_size: int = 64, short_list: int = 200) -> DataFrame:
    """``id, n_shingles, component_id`` of every distinct id of ``docs``.

    Two documents are linked if the Jaccard similarity of their sets of
    ``words``-word runs is at least ``similarity`` (in whole percents); a
    component is everything reachable over links, named by its smallest id. A
    text of fewer words is one run. Empty texts and null texts have no runs and
    are linked with nothing. Rows that repeat an id count as one document with
    all their links. Rows without an id are left out. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    table = saved(sketches(docs, words, sketch_size), "sketches")
    filled = table.where("n_shingles > 0")
    reps = filled.groupBy("digest").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    repeated = reps.where("copies > 1").select("digest", F.col("id").alias("b"))
    copies = join_spread(filled.select("digest", F.col("id").alias("a")), repeated, "digest").where("a <> b").select("a", "b")
    reps = saved(filled.join(reps.select("id"), "id", "left_semi").select("id", "n_shingles", "sketch").dropDuplicates(["id"]), "distinct-sketches")

    whole = F.ceil(F.col("n_shingles") * similarity - 1e-9)
    lists = saved(_prefixes(reps.withColumnRenamed("sketch", "hashes"),
                            F.least(whole, F.lit(required_overlap(similarity, sketch_size)))), "sketch-lists")
    long = lists.where(F.col("holders") > short_list)
    near = saved(_estimated(_pairs_of_short_lists(lists.where(F.col("holders") <= short_list), similarity), reps,
                            similarity, sketch_size), "candidate-pairs")
    ids = near.select(F.col("a").alias("id")).union(near.select("b")).union(long.select("id")).distinct()
    sets = saved(_full_sets(docs, ids, words), "run-sets")
    stars = saved(_estimated(_stars_of_long_lists(long, sets, similarity), reps, similarity, sketch_size),
                  "candidate-pairs")
    pairs = near.union(stars)

    ends = pairs.union(pairs.select("b", "a", "estimate"))
    best = ends.groupBy("a").agg(F.max_by("b", F.struct("estimate", -F.col("b"))).alias("b"))
    joined = connected_components(_confirmed(best, sets, similarity))
    rest = (
        pairs.select("a", "b")
        .join(joined.select(F.col("id").alias("a"), F.col("component_id").alias("ca")), "a", "left")
        .join(joined.select(F.col("id").alias("b"), F.col("component_id").alias("cb")), "b", "left")
        .where("coalesce(ca, a) <> coalesce(cb, b)").select("a", "b").distinct()
    )
    links = component_links(joined).union(_confirmed(rest, sets, similarity))
    if not long.isEmpty():
        joined = connected_components(links)
        crowd = sets.join(long.select("id").distinct(), "id", "left_semi").withColumn("n_shingles", F.size("hashes"))
        open_ = _prefixes(crowd, whole).join(joined, "id", "left").select(
            F.col("value").alias("key"), F.col("id").alias("node"), F.coalesce("component_id", "id").alias("part"),
            F.col("n_shingles").alias("size"), "reach")
        missed = _estimated(pairs_between_parts(open_, similarity), reps, similarity, sketch_size)
        links = component_links(joined).union(_confirmed(saved(missed, "candidate-pairs"), sets, similarity))
    found = connected_components(links.union(copies))
    return (
        table.groupBy("id").agg(F.max("n_shingles").alias("n_shingles")).join(found, "id", "left")
        .select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
    )
