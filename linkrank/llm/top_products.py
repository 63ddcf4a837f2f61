"""Exact search for the vectors with the highest inner products.

Vectors are grouped into buckets of similar length, longest first. What a query's
tenth-best score so far demands of a bucket is a cosine: the score divided by the
lengths of the query and of the bucket's longest vector. Each bucket and query
picks the pruning that this local threshold allows:

* above 1, nothing in the bucket can reach the score;
* when high, a partner must lie close to the query in every single coordinate, so
  the query's largest coordinates rule most vectors out;
* else only vectors that are too short are ruled out.

The products of all that remain are computed exactly, on integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.tables import saved

FOUND = "query_id long, vec_id long, score long"
_BUCKET = "length double, size long, ids binary, vectors binary"
#: Integers up to here are exact in 32-bit and in 64-bit floats.
_EXACT32, _EXACT64 = float(1 << 24), float(1 << 53)
#: The score of a place that no partner has taken yet.
_OPEN = -(1 << 62)


@dataclass
class Bucket:
    """Vectors in order of their ids, with their lengths."""

    ids: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, ids: bytes, vectors: bytes) -> Bucket:
        ids = np.frombuffer(ids, np.int64)
        vectors = np.frombuffer(vectors, np.int64).reshape(len(ids), -1)
        return cls(ids, vectors, np.sqrt((vectors.astype(np.float64) ** 2).sum(1)))


def _packed(per_bucket: int):
    """Join rows ``id, vector`` that come in order of length into buckets."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, per_bucket):
                rows = batch.slice(start, per_bucket)
                ids, vectors = rows.column(0).to_numpy(), rows.column(1)
                sizes = vectors.value_lengths().to_numpy()
                width = int(sizes.max())
                # Shorter vectors are filled up with zeros, which add nothing to a product.
                full = np.zeros((len(ids), width), np.int64)
                full[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
                order = np.argsort(ids, kind="stable")
                bucket = Bucket.of(ids[order].tobytes(), full[order].tobytes()) if width else Bucket(ids[order], full, np.zeros(len(ids)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([float(bucket.lengths.max())]), pa.array([len(ids)], pa.int64()),
                     pa.array([bucket.ids.tobytes()], pa.binary()), pa.array([bucket.vectors.tobytes()], pa.binary())],
                    ["length", "size", "ids", "vectors"])

    return pack


class Search:
    """The best ``k`` partners of every query among the buckets seen so far."""

    def __init__(self, queries: Bucket, k: int, close: float = 0.8, coordinates: int = 4):
        self.queries, self.k, self.close = queries, k, close
        self.scores = np.full((len(queries.ids), k), _OPEN)
        self.partners = np.full((len(queries.ids), k), np.iinfo(np.int64).max)
        unit = queries.vectors / np.maximum(queries.lengths, 1e-300)[:, None]
        self.focus = np.argsort(-np.abs(unit), axis=1)[:, :coordinates]
        self.direction = np.take_along_axis(unit, self.focus, 1)

    def scan(self, bucket: Bucket) -> None:
        longest = bucket.lengths.max()
        lowest = self.scores[:, -1].astype(np.float64)
        reach = self.queries.lengths * longest
        # A little less than the exact cosine, so that rounding never rules out a partner.
        needed = np.where(lowest > 0, lowest / np.maximum(reach, 1e-300), -1.0) * (1 - 1e-9)
        near = (needed >= self.close) & (needed <= 1)
        for q in np.flatnonzero(near).tolist():
            self._verify(np.array([q]), bucket, self._close_in_coordinates(q, bucket, needed[q]))
        rest = np.flatnonzero(needed < self.close)
        if len(rest):
            shortest = (needed[rest] * longest).min()
            self._verify(rest, bucket, np.flatnonzero(bucket.lengths >= shortest))

    def _close_in_coordinates(self, q: int, bucket: Bucket, cosine: float) -> np.ndarray:
        """Places whose unit vector may have this cosine with the query, by each of its largest coordinates."""
        left = np.arange(len(bucket.ids))
        width = bucket.vectors.shape[1]
        for axis, own in zip(self.focus[q].tolist(), self.direction[q].tolist(), strict=True):
            if axis < width:
                # Both are unit vectors: their remaining parts can add sqrt((1 - own^2)(1 - other^2)) at most.
                spread = np.sqrt(max(0.0, (1 - own * own) * (1 - cosine * cosine))) + 1e-6
                other = bucket.vectors[left, axis] / np.maximum(bucket.lengths[left], 1e-300)
                # The cosine that a shorter vector needs is higher still, so this range is wide enough for it.
                keep = other >= own * cosine - spread if own >= 0 else other <= own * cosine + spread
                left = left[keep]
        return left

    def _verify(self, rows: np.ndarray, bucket: Bucket, places: np.ndarray) -> None:
        """Compute the products of some queries with some vectors, and keep the best."""
        if not len(places):
            return
        width = min(self.queries.vectors.shape[1], bucket.vectors.shape[1])
        mine, other = self.queries.vectors[rows, :width], bucket.vectors[places, :width]
        largest = self.queries.lengths[rows].max() * bucket.lengths[places].max()
        if largest >= 2.0**62:
            raise ValueError("inner products of these vectors do not fit 64-bit integers")
        exact = np.float32 if largest < _EXACT32 else np.float64 if largest < _EXACT64 else np.int64
        products = (mine.astype(exact) @ other.astype(exact).T).astype(np.int64)
        ids = bucket.ids[places]
        products[self.queries.ids[rows][:, None] == ids] = _OPEN
        # Only queries for which something new is good enough go on; ids ascend within a bucket.
        better = np.flatnonzero((products >= self.scores[rows, -1][:, None]).any(1))
        for r in better.tolist():
            q = rows[r]
            new = np.flatnonzero(products[r] >= self.scores[q, -1])
            if len(new) > self.k:
                least = np.partition(products[r, new], -self.k)[-self.k]
                above = new[products[r, new] > least]
                new = np.concatenate((above, new[products[r, new] == least][: self.k - len(above)]))
            scores = np.concatenate((self.scores[q], products[r, new]))
            partners = np.concatenate((self.partners[q], ids[new]))
            order = np.lexsort((partners, -scores))[: self.k]
            self.scores[q], self.partners[q] = scores[order], partners[order]

    def found(self) -> Iterator[pa.RecordBatch]:
        good = self.scores > _OPEN
        table = pa.table({"query_id": np.repeat(self.queries.ids, good.sum(1)), "vec_id": self.partners[good], "score": self.scores[good]})
        yield from table.to_batches(50_000)


def scaled(vector, factor: int = 1024):
    """A vector's components times ``factor``, rounded down; null if one is null or not finite."""
    usable = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10, *, per_bucket: int = 2048,
                 numbers_at_once: int = 4_000_000) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest inner products of each query.

    Both tables have ``id`` and ``vector``, an array of whole numbers. Equal scores
    go by the smaller id; a vector is not compared with the query of its own id.
    Rows without an id or a vector are ignored, other columns too; repeated rows
    stand in the result as often as they occur. Vectors of different sizes are
    compared as if the shorter one went on with zeros. No vectors or no queries
    give no rows.

    The queries travel to every worker, in one pass as many as have about
    ``numbers_at_once`` components together. More take several passes over the
    saved buckets.
    """
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    rows = vectors.where("id is not null and vector is not null").select("id", "vector", length.alias("length"))
    ordered = rows.repartitionByRange(F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id").select("id", "vector")
    buckets = saved(ordered.mapInArrow(_packed(per_bucket), _BUCKET), "vector-buckets")
    queries = queries.where("id is not null and vector is not null").select(F.col("id").cast("long").alias("id"), "vector")
    passes = (queries.agg(F.sum(F.size("vector"))).first()[0] or 0) // numbers_at_once + 1
    found = None
    for part in range(passes):
        chosen = queries.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == part) if passes > 1 else queries
        some = _search(buckets, chosen, k)
        found = some if found is None else found.union(some)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(buckets: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    groups = queries.mapInArrow(_packed(2_000), _BUCKET).select("ids", "vectors").collect()
    shared = buckets.sparkSession.sparkContext.broadcast([(bytes(g.ids), bytes(g.vectors)) for g in groups])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = [Search(Bucket.of(*group), k) for group in shared.value]
        for batch in batches:
            for ids, vectors in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                bucket = Bucket.of(ids, vectors)
                for group in groups:
                    group.scan(bucket)
        for group in groups:
            yield from group.found()

    return buckets.select("ids", "vectors").mapInArrow(search, FOUND)
