"""Exact ranked search for words, over ball trees of sparse document vectors.

A document is a sparse vector with one weight per search term that it holds, and
a search is a vector of term weights; a document's score is their inner product.
Each task splits its documents into small balls, every one with its centroid and
radius. No document of a ball can score higher than the centroid's product plus
radius times length of the search. A search visits the balls best-first, scores
the documents of a leaf exactly, on integers, and stops at the first ball that
cannot reach its k-th best score.

Texts are read once. That pass keeps the counts of the search terms, and from it
come the corpus statistics that the weights need.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.decontamination import normal_words
from linkrank.llm.tables import saved, slices

_COUNTED = "id long, n long, docs long, terms array<int>, counts array<long>"
FOUND = "search int, id long, score long"
_LEAF = 32


@dataclass
class Searches:
    """The distinct terms of every search, as term numbers, and each term's weight."""

    terms: list[np.ndarray]
    weights: np.ndarray
    docs: int
    words: int

    def weigh(self, n: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What a term adds to a document of ``n`` words per unit of its weight, in billionths."""
        m = 50 + (50 * n * self.docs) // self.words
        return (1_000_000_000 * counts) // (1000 * counts + 20 * m)


class BallTree:
    """Rows of a matrix in balls; each ball splits where its rows differ most."""

    def __init__(self, rows: np.ndarray):
        self.balls: list[tuple[np.ndarray, int, int]] = []
        centroids, radii = [], []

        def add(members: np.ndarray) -> int:
            some = rows[members].astype(np.float64)
            centre = some.mean(0)
            away = ((some - centre) ** 2).sum(1)
            place = len(self.balls)
            centroids.append(centre)
            radii.append(math.sqrt(away.max()))
            self.balls.append((members, -1, -1))
            if len(members) > _LEAF and away.max() > 0:
                one = some[away.argmax()]
                other = some[((some - one) ** 2).sum(1).argmax()]
                order = np.argsort(some @ (other - one), kind="stable")
                half = len(order) // 2
                self.balls[place] = (members, add(members[order[:half]]), add(members[order[half:]]))
            return place

        add(np.arange(len(rows)))
        self.centroids, self.radii = np.array(centroids), np.array(radii)

    def bounds(self, searches: np.ndarray) -> np.ndarray:
        """The highest score that each search can have in each ball, with room for rounding."""
        length = np.sqrt((searches**2).sum(0))
        return (self.centroids @ searches + self.radii[:, None] * length) * (1 + 1e-9) + 1


class _Best:
    """The best ``k`` documents of each search so far, with their scores."""

    def __init__(self, searches: int, k: int):
        self.k = k
        self.kept: list[list[tuple[int, int]]] = [[] for _ in range(searches)]

    def lowest(self, search: int) -> int:
        """The score that a further document must reach."""
        return self.kept[search][0][0] if len(self.kept[search]) == self.k else 1

    def add(self, search: int, scores: np.ndarray, ids: np.ndarray) -> None:
        kept = self.kept[search]
        for i in np.flatnonzero(scores >= self.lowest(search)).tolist():
            entry = (int(scores[i]), -int(ids[i]))
            if len(kept) < self.k:
                heapq.heappush(kept, entry)
            elif entry > kept[0]:
                heapq.heapreplace(kept, entry)


def _search_block(best: _Best, searches: Searches, ids: np.ndarray, rows: np.ndarray, terms: np.ndarray) -> None:
    """Visit one tree for every search. ``rows`` has a column for each of the sorted ``terms``."""
    tree = BallTree(rows)
    columns = [np.searchsorted(terms, t[np.isin(t, terms, assume_unique=True)]) for t in searches.terms]
    wanted = np.zeros((len(terms), len(columns)))
    for s, own in enumerate(columns):
        wanted[own, s] = searches.weights[terms[own]]
    bounds = tree.bounds(wanted)
    for s, own in enumerate(columns):
        if not len(own):
            continue
        bound, weight = bounds[:, s], searches.weights[terms[own]]
        open_balls = [(-bound[0], 0)]
        while open_balls and -open_balls[0][0] >= best.lowest(s):
            _, ball = heapq.heappop(open_balls)
            members, left, right = tree.balls[ball]
            if left < 0:
                best.add(s, rows[np.ix_(members, own)] @ weight, ids[members])
            else:
                heapq.heappush(open_balls, (-bound[left], left))
                heapq.heappush(open_balls, (-bound[right], right))


def _term_counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document its words and its counts of search terms; per task a row with the sums (null id)."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        holders, n_docs, n_words = np.zeros(len(shared.value), np.int64), 0, 0
        for batch in slices(batches):
            out = []
            for id_, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = normal_words(text)
                if not words:
                    continue
                n_docs, n_words = n_docs + 1, n_words + len(words)
                found = np.fromiter((n for n in map(number, words) if n is not None), np.int32)
                terms, counts = np.unique(found, return_counts=True)
                holders[terms] += 1
                if len(terms) and id_ is not None:
                    out.append((id_, len(words), terms, counts))
            if out:
                ids, sizes, terms, counts = zip(*out, strict=True)
                yield _counted(ids, sizes, [None] * len(ids), terms, counts)
        yield _counted([None], [n_words], [n_docs], [np.arange(len(holders))], [holders])

    return docs.select(F.col("id").cast("long").alias("id"), "text").mapInArrow(count, _COUNTED)


def _counted(ids, sizes, docs, terms, counts) -> pa.RecordBatch:
    ends = np.cumsum([0, *map(len, terms)]).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(docs, pa.int64()),
         pa.ListArray.from_arrays(ends, pa.array(np.concatenate(terms), pa.int32())),
         pa.ListArray.from_arrays(ends, pa.array(np.concatenate(counts), pa.int64()))],
        ["id", "n", "docs", "terms", "counts"])


def top_documents(docs: DataFrame, searches: DataFrame, k: int = 50, *, terms_at_once: int = 200_000) -> DataFrame:
    """``id, rank, doc_id, score``: for each search the ``k`` documents that score highest, above 0.

    ``docs`` has ``id`` and ``text``, ``searches`` an ``id`` of any type and
    ``text``. Terms are runs of letters, digits and non-ASCII characters, with A-Z in
    lower case. A term's weight falls with the share of documents that hold it; its
    use in a document counts less the more often it occurs and the longer the
    document is. All scores are whole numbers, and equal ones go by the smaller
    ``doc_id``.

    Null texts hold no terms. Documents without an id count for the statistics, but
    are not found. Rows of ``searches`` with the same id are one search for all their
    terms; a null id is an id like others. Repeated documents rank as often as they
    occur. No documents or no searches give no rows; other columns are ignored.

    Searches travel to every worker. Their size is checked: about ``terms_at_once``
    terms go in one pass over the documents, and more take several passes.
    """
    spark = docs.sparkSession
    size = searches.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = int(size) // (6 * terms_at_once) + 1
    found = None
    for part in range(passes):
        chosen = searches.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == part) if passes > 1 else searches
        words: dict = {}
        for row in chosen.select("id", "text").collect():
            words.setdefault(row.id, set()).update(normal_words(row.text))
        numbers = {term: i for i, term in enumerate(sorted(set().union(*words.values())))}
        if not numbers:
            continue
        counted = saved(_term_counts(docs, numbers), "term-counts")
        names = spark.createDataFrame(list(enumerate(words)), f"search int, search_id {searches.schema['id'].dataType.simpleString()}")
        some = _searched(counted, [np.array(sorted(numbers[w] for w in own), np.int64) for own in words.values()], len(numbers), k)
        some = some.join(F.broadcast(names), "search").drop("search")
        found = some if found is None else found.union(some)
    if found is None:
        found = spark.createDataFrame([], f"id long, score long, search_id {searches.schema['id'].dataType.simpleString()}")
    order = Window.partitionBy("search_id").orderBy(F.desc("score"), "id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select(F.col("search_id").alias("id"), "rank", F.col("id").alias("doc_id"), "score")


def _searched(counted: DataFrame, terms: list[np.ndarray], n_terms: int, k: int) -> DataFrame:
    sums = counted.where("id is null")
    total = sums.agg(F.sum("docs"), F.sum("n")).first()
    docs, words = int(total[0] or 0), int(total[1] or 0)
    held = np.zeros(n_terms, np.int64)
    pairs = sums.select(F.explode(F.arrays_zip("terms", "counts")).alias("t")).groupBy("t.terms").agg(F.sum("t.counts").alias("df"))
    for row in pairs.collect():
        held[row.terms] = row.df
    weights = np.array([math.floor(1000 * math.log((2 * docs + 2) / (2 * int(df) + 1))) for df in held], np.int64)
    shared = counted.sparkSession.sparkContext.broadcast(Searches(terms, weights, docs, max(words, 1)))
    together = max(_LEAF, min(1024, (1 << 23) // n_terms))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = shared.value
        best = _Best(len(searches.terms), k)
        for batch in slices(batches, together):
            ids, n, of_terms, of_counts = (batch.column(i) for i in range(4))
            sizes = of_terms.value_lengths().to_numpy()
            terms, column = np.unique(of_terms.flatten().to_numpy(), return_inverse=True)
            rows = np.zeros((len(ids), len(terms)), np.int64)
            rows[np.repeat(np.arange(len(ids)), sizes), column] = searches.weigh(np.repeat(n.to_numpy(), sizes), of_counts.flatten().to_numpy())
            _search_block(best, searches, ids.to_numpy(), rows, terms)
        rows = [(s, -id_, score) for s, kept in enumerate(best.kept) for score, id_ in kept]
        if rows:
            search, ids, scores = zip(*rows, strict=True)
            yield from pa.table({"search": pa.array(search, pa.int32()), "id": ids, "score": scores}).to_batches(50_000)

    return counted.where("id is not null").select("id", "n", "terms", "counts").mapInArrow(search, FOUND)
