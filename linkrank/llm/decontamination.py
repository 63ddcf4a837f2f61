"""Benchmark text inside training documents, found by one Aho-Corasick automaton.

Every run of ``window`` consecutive words of a benchmark item is a pattern (an
item with fewer words is one pattern). All patterns of all items go into a
single automaton over word numbers, so a document is read once, however many
items there are. Hits are word positions and are mapped back to character
offsets of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.tables import slices

#: ASCII letters in lower case; every ASCII character but letters and digits becomes a blank.
_NORMAL = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

SCHEMA = (
    "id long, n_words long, n_hit long, items array<string>, spans array<struct<start: long, end: long>>"
)


def normal_words(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(_NORMAL).split() if text else []


@cache
def _automaton(items: tuple[tuple[str | None, str | None], ...], window: int):
    """The automaton, and the number of each word that a pattern has (others count as 0)."""
    numbers: dict[bytes, int] = {}
    owners: dict[tuple[int, ...], set[str]] = {}
    for item, text in items:
        words = [numbers.setdefault(w, len(numbers) + 1) for w in normal_words(text)]
        for i in range(max(1, len(words) - window + 1) if words else 0):
            owners.setdefault(tuple(words[i : i + window]), set()).update({item} - {None})
    found = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for pattern, names in owners.items():
        found.add_word(pattern, (len(pattern), names))
    if owners:
        found.make_automaton()
    return (found if owners else None), numbers


def _character_spans(text: str, hit: np.ndarray) -> list[dict]:
    """Character ranges of the runs of hit words."""
    offsets = [m.span() for m in _WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.view(np.int8), [0]))))
    return [{"start": offsets[a][0], "end": offsets[b - 1][1]} for a, b in edges.reshape(-1, 2).tolist()]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                   item_id_col: str = "item_id", item_text_col: str = "text", window: int = 13,
                   max_benchmark_chars: int = 200_000_000) -> DataFrame:
    """``id, n_words, n_hit, items, spans`` of every row of ``docs``.

    ``n_hit`` counts the document's words inside any benchmark window, ``items``
    lists the items with such windows (distinct, sorted) and ``spans`` the
    character ranges of the hit passages. Null and empty texts have no words.
    An item without words matches nothing; one without an id still marks words,
    but is not listed. Rows that repeat a document give repeated results.

    Each worker builds the automaton from the whole benchmark, which is why its
    size is checked: beyond ``max_benchmark_chars`` a ``ValueError`` asks for
    several calls over parts of it.
    """
    shared = _shared_items(docs, benchmark, item_id_col, item_text_col, max_benchmark_chars)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield _scanned(batch.column(0), batch.column(1), shared.value, window)

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(scan, SCHEMA)


def keep_clean(docs: DataFrame, benchmark: DataFrame, *, text_col: str = "text", item_id_col: str = "item_id",
               item_text_col: str = "text", window: int = 13, percent: int = 5,
               max_benchmark_chars: int = 200_000_000) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with all their columns.

    The rows pass through the scanning task, so no join is needed and repeated
    or missing ids do not matter.
    """
    shared = _shared_items(docs, benchmark, item_id_col, item_text_col, max_benchmark_chars)
    place = docs.columns.index(text_col)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = _scanned(batch.column(place), batch.column(place), shared.value, window)
            counts = zip(found["n_hit"].to_pylist(), found["n_words"].to_pylist(), strict=True)
            yield batch.filter(pa.array([not hit or 100 * hit < percent * words for hit, words in counts], pa.bool_()))

    return docs.mapInArrow(choose, docs.schema)


def _shared_items(docs: DataFrame, benchmark: DataFrame, item_id_col: str, item_text_col: str, max_benchmark_chars: int):
    """The benchmark's distinct items for every worker, after a check of their size."""
    items = benchmark.select(F.col(item_id_col).cast("string").alias("i"), F.col(item_text_col).alias("t"))
    size = items.agg(F.coalesce(F.sum(F.length("t")), F.lit(0))).first()[0]
    if size > max_benchmark_chars:
        raise ValueError(f"the benchmark has {size} characters, over {max_benchmark_chars}: pass it in parts")
    return docs.sparkSession.sparkContext.broadcast(
        tuple(sorted({(r.i, r.t) for r in items.collect() if r.t}, key=lambda x: (x[0] or "", x[1])))
    )


def _scanned(ids: pa.Array, texts: pa.Array, items: tuple, window: int) -> pa.RecordBatch:
    automaton, numbers = _automaton(items, window)
    number = numbers.get
    n_words, n_hit, names, spans = [], [], [], []
    for text in texts.to_pylist():
        words = normal_words(text)
        n_words.append(len(words))
        ends = list(automaton.iter(tuple([number(w, 0) for w in words]))) if automaton and words else []
        hit = np.zeros(len(words), bool)
        items_hit: set[str] = set()
        for end, (length, owners) in ends:
            hit[end - length + 1 : end + 1] = True
            items_hit |= owners
        n_hit.append(int(hit.sum()))
        names.append(sorted(items_hit))
        spans.append(_character_spans(text, hit) if ends else [])
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(names, pa.list_(pa.string())),
         pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
        ["id", "n_words", "n_hit", "items", "spans"])


def is_contaminated(percent: int = 5) -> Column:
    """True for results of ``benchmark_hits`` with a hit and at least ``percent`` in a hundred words hit."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))
