"""Repeated passages across documents, by MinHash banding of paragraphs.

Each line with enough words is a paragraph. Equal ones (in lower case, apart
from white space) are one node. The nodes' MinHash signatures are cut into bands,
tuned so that a pair at the wanted similarity meets in at least one band almost
surely. Paragraphs that meet are verified on their full sets of word runs,
linked ones form clusters, and every occurrence but a cluster's first is to be
removed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.tables import component_links, connected_components, join_spread, pairs_between_parts, saved, slices
from linkrank.llm.words import hash_words, mixed, run_hashes, words_of


def bands_for(similarity: float, recall: float, rows: int) -> int:
    """Bands of ``rows`` minima that a pair at ``similarity`` needs to meet with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def _lines(text: str | None, min_words: int) -> Iterator[tuple[int, str, list[bytes]]]:
    """Offset, text and words of every line that is long enough."""
    at = 0
    for line in (text or "").split("\n"):
        if len(line) >= 2 * min_words - 1 and len(words := words_of(line)) >= min_words:
            yield at, line, words
        at += len(line) + 1


def _node(words: list[bytes]) -> int:
    return xxhash.xxh3_64_intdigest(b" ".join(words))


def paragraphs(docs: DataFrame, min_words: int) -> DataFrame:
    """``id, start, end, node, n_words`` of every paragraph of ``docs (id, text)``; ends are exclusive."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, starts, ends, nodes, sizes = [], [], [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                for at, line, words in _lines(text, min_words):
                    ids.append(doc)
                    starts.append(at)
                    ends.append(at + len(line))
                    nodes.append(_node(words))
                    sizes.append(len(words))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64()),
                 pa.array(np.array(nodes, np.uint64).view(np.int64)), pa.array(sizes, pa.int64())],
                ["id", "start", "end", "node", "n_words"])

    return docs.mapInArrow(cut, "id long, start long, end long, node long, n_words long")


def _new_lines(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[dict[int, tuple[str, list[bytes]]]]:
    """Text and words by node, for some documents at a time; a batch's repeats are left out."""
    for batch in batches:
        seen: set[int] = set()
        for some in slices(iter([batch])):
            found = {}
            for text in some.column(1).to_pylist():
                for _, line, words in _lines(text, min_words):
                    if (node := _node(words)) not in seen:
                        seen.add(node)
                        found[node] = line, words
            if found:
                yield found


def band_keys(lines: list[list[bytes]], words: int, bands: int, rows: int) -> np.ndarray:
    """One row of band keys per line: each hashes the smallest run hashes under ``rows`` seeds."""
    sizes = np.array([max(len(line), words) for line in lines])
    hashes = np.zeros(sizes.sum(), np.uint64)
    firsts = np.cumsum(sizes) - sizes
    for first, line in zip(firsts.tolist(), lines, strict=True):
        hashes[first : first + len(line)] = hash_words(line)
    # Runs that reach into the next line are skipped.
    runs = run_hashes(hashes, words)
    inside = np.ones(len(hashes), bool)
    for i in range(1, words):
        inside[firsts + sizes - i] = False
    runs = runs[inside[: len(runs)]]
    firsts -= np.arange(len(lines)) * (words - 1)
    out = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(lines), 1))
    for i, seed in enumerate(mixed(np.arange(1, bands * rows + 1, dtype=np.uint64))):
        band = i // rows
        out[:, band] = mixed(out[:, band] + np.minimum.reduceat(mixed(runs ^ seed), firsts))
    return out


def _banded(docs: DataFrame, min_words: int, words: int, bands: int, rows: int) -> DataFrame:
    """``node, bands``: the band keys of every paragraph; a node's rows are all equal."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _new_lines(batches, min_words):
            keys = band_keys([line for _, line in found.values()], words, bands, rows).view(np.int64)
            ends = np.arange(0, keys.size + 1, bands, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(list(found), np.uint64).view(np.int64)), pa.ListArray.from_arrays(ends, keys.ravel())], ["node", "bands"])

    return docs.mapInArrow(sign, "node long, bands array<long>")


def _full_sets(nodes: DataFrame, docs: DataFrame, min_words: int, words: int) -> DataFrame:
    """``node, runs``: all run hashes of these paragraphs."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _new_lines(batches, min_words):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(list(found), np.uint64).view(np.int64)), pa.array([line for line, _ in found.values()])], ["node", "line"])

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [np.unique(run_hashes(hash_words(words_of(t)), words)).view(np.int64) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["node", "runs"])

    texts = docs.mapInArrow(lines, "node long, line string").join(nodes.hint("shuffle_hash"), "node", "left_semi")
    return texts.dropDuplicates(["node"]).mapInArrow(full, "node long, runs array<long>")


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The ``a, b`` whose full run sets reach the similarity."""
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("runs").alias("s")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("runs").alias("t")), "b")
    common = F.size(F.array_intersect("s", "t"))
    return both.where(100 * common >= round(100 * similarity) * (F.size("s") + F.size("t") - common)).select("a", "b")


def repeated_paragraphs(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", min_words: int = 15,
                        words: int = 5, similarity: float = 0.8, recall: float = 0.999, rows: int = 3) -> DataFrame:
    """``id, start, end, n_words, cluster, copies, kept`` of every paragraph that occurs more than once.

    ``start`` and ``end`` are character offsets. Paragraphs are linked when the
    Jaccard similarity of their sets of ``words``-word runs is at least
    ``similarity``; ``cluster`` names everything reachable over links and
    ``copies`` counts its occurrences, of which only the first by id and offset
    is ``kept``. Paragraphs under ``min_words`` words are left alone, as are
    null and empty texts. Repeated rows of a document count as copies of it, and
    the first one's paragraphs are kept together. Rows without an id are left out.

    Every member of a band is first compared with one of the band, picked by a
    different order per band. What these links join needs no more checks; all
    other pairs that meet in a band are then compared as well.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    bands = bands_for(similarity, recall, rows)
    places = saved(paragraphs(docs, min_words), "paragraphs")
    signed = saved(_banded(docs, min_words, words, bands, rows).distinct(), "paragraph-bands")
    band_rows = signed.select("node", F.explode("bands").alias("band"))
    shared = band_rows.groupBy("band").agg(
        F.count("*").alias("members"), F.min_by("node", F.xxhash64("node", "band")).alias("head")).where("members > 1")
    met = saved(band_rows.join(shared, "band"), "paragraph-meetings")
    sets = saved(_full_sets(met.select("node").distinct(), docs, min_words, words), "paragraph-sets")
    stars = met.where("node <> head").select(F.least("node", "head").alias("a"), F.greatest("node", "head").alias("b"))
    joined = connected_components(_verified(stars.distinct(), sets, similarity))
    # Two paragraphs can share no more than the runs that more than one paragraph has.
    runs = sets.select("node", F.size("runs").cast("long").alias("n_runs"), F.explode("runs").alias("run"))
    shared_runs = runs.groupBy("run").agg(F.count("*").alias("holders")).where("holders > 1")
    reach = runs.join(shared_runs, "run").groupBy("node", "n_runs").agg(F.count("*").alias("reach"))
    open_ = met.where("members > 2").join(reach, "node").join(joined.withColumnRenamed("id", "node"), "node", "left").select(
        F.col("band").alias("key"), "node", F.coalesce("component_id", "node").alias("part"), F.col("n_runs").alias("size"), "reach")
    rest = pairs_between_parts(open_, similarity)
    links = component_links(joined).union(_verified(saved(rest, "paragraph-pairs"), sets, similarity))
    clusters = connected_components(links).withColumnsRenamed({"id": "node", "component_id": "cluster"})
    placed = places.join(clusters, "node", "left").withColumn("cluster", F.coalesce("cluster", "node"))
    placed = saved(placed, "clustered-paragraphs")
    groups = placed.groupBy("cluster").agg(
        F.count("*").alias("copies"), F.min(F.struct("id", "start")).alias("first")).where("copies > 1")
    return join_spread(placed, groups, "cluster").select(
        "id", "start", "end", "n_words", "cluster", "copies", (F.struct("id", "start") == F.col("first")).alias("kept"))
