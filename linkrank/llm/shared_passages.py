"""Passages that stand word for word in several places, wherever they begin and end.

Every window of ``least`` words belongs to its smallest half-length run of words.
That choice depends on the window's words alone, so equal windows always belong
to equal runs, however different the texts around them are. Neighbouring windows
of one run form a segment, and segments are all that is compared at first:

1. A run whose segments are all equal is settled: each of its windows stands in
   the same places.
2. Other runs are compared window by window, one segment of each kind.
3. Windows that repeat the same earlier place in a row are joined to the longest
   passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.tables import join_spread, saved, slices
from linkrank.llm.words import hash_words, mixed, word_places, words_of

#: Window starts per block by which passages look up the place they repeat.
BLOCK = 64


def _long_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash per run of ``length`` words, put together from runs of doubling length."""
    out, held = mixed(hashes), 1
    while held < length:
        # The last step's halves overlap, and still cover every word.
        step = min(held, length - held)
        out = mixed(out[:-step] + mixed(out[step:]))
        held += step
    return out


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the first smallest value among ``width`` neighbours, for every start."""
    places, held = np.arange(len(values)), 1
    while held < width:
        step = min(held, width - held)
        left, right = places[:-step], places[step:]
        places = np.where(values[right] < values[left], right, left)
        held += step
    return places


def _windows(text: str | None, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every window of ``least`` words, the place of its smallest half-length run, and that run's hash."""
    hashes, half = hash_words(words_of(text)), (least + 1) // 2
    if len(hashes) < least:
        return hashes[:0], np.empty(0, np.int64), hashes[:0]
    runs = _long_runs(hashes, half)
    places = _smallest(runs, least - half + 1)
    # The runs at both ends cover the window.
    return mixed(runs[: len(places)] + mixed(runs[least - half :])), places, runs[places]


def _segments(docs: DataFrame, least: int) -> DataFrame:
    """``run, segment, size, late, id, at`` of each segment of ``docs (id, text, gone)``.

    ``at`` is its first window's first word, ``size`` its number of windows, and
    ``late`` tells whether they touch one of the character ranges in ``gone``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [[np.empty(0, kind)] for kind in (np.uint64, np.uint64, np.int64, bool, np.int64, np.int64)]
            for doc, text, gone in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                windows, places, runs = _windows(text, least)
                if not len(windows):
                    continue
                late = np.zeros(len(windows), bool)
                if gone:
                    starts, ends = word_places(text)
                    steps = np.zeros(len(starts) + 1, np.int64)
                    for span in gone:
                        steps[np.searchsorted(ends, span["start"], "right")] += 1
                        steps[np.searchsorted(starts, span["end"])] -= 1
                    touched = np.concatenate(([0], np.cumsum(np.cumsum(steps[:-1]) > 0)))
                    late = touched[least:] > touched[:-least]
                at = np.flatnonzero(np.concatenate(([True], (places[1:] != places[:-1]) | (late[1:] != late[:-1]))))
                size = np.diff(np.append(at, len(windows)))
                # The first and the last window cover all words between them.
                segment = mixed(windows[at] + mixed(windows[at + size - 1] + size.astype(np.uint64)))
                for column, values in zip(found, (runs[at], segment, size, late[at], np.full(len(at), doc), at), strict=True):
                    column.append(values)
            run, segment, size, late, ids, at = (np.concatenate(c) for c in found)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (run.view(np.int64), segment.view(np.int64), size, late, ids, at)],
                                             ["run", "segment", "size", "late", "id", "at"])

    return docs.mapInArrow(cut, "run long, segment long, size long, late boolean, id long, at long")


def _opened(docs: DataFrame, kinds: DataFrame, least: int) -> DataFrame:
    """``window, segment, place, n, late, id, at``: the windows of each of ``kinds (segment, size, n, first)``."""

    def list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 100):
            for doc, text, wanted in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                windows, _, _ = _windows(text, least)
                size = np.array([w["size"] for w in wanted])
                place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                segment, n, late, at = (np.repeat([w[k] for w in wanted], size) for k in ("segment", "n", "late", "at"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (windows[at + place].view(np.int64), segment, place, n, late, np.full(len(at), doc), at + place)],
                    ["window", "segment", "place", "n", "late", "id", "at"])

    wanted = kinds.groupBy(F.col("first.id").alias("id")).agg(
        F.collect_list(F.struct("segment", "size", "n", "first.late", "first.at")).alias("wanted"))
    return docs.select("id", "text").dropDuplicates(["id"]).join(wanted, "id").mapInArrow(
        list_windows, "window long, segment long, place long, n long, late boolean, id long, at long")


def _placed(docs: DataFrame, passages: DataFrame, least: int) -> DataFrame:
    """``passages`` with character offsets instead of the first words of their first and last windows."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 100):
            rows = []
            for doc, text, found in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                starts, ends = word_places(text)
                rows += [(doc, int(starts[p["low"]]), int(ends[p["high"] + least - 1]), p["high"] - p["low"] + least, p["cluster"],
                          p["copies"], p["kept"]) for p in found]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)],
                                                 ["id", "start", "end", "n_words", "cluster", "copies", "kept"])

    held = passages.groupBy("id").agg(F.collect_list(F.struct("low", "high", "cluster", "copies", "kept")).alias("found"))
    return docs.select("id", "text").join(held, "id").mapInArrow(
        place, "id long, start long, end long, n_words long, cluster long, copies long, kept boolean")


def shared_passages(docs: DataFrame, gone: DataFrame | None = None, *, id_col: str = "doc_id", text_col: str = "text",
                    least: int = 50) -> DataFrame:
    """``id, start, end, n_words, cluster, copies, kept`` of every passage that stands elsewhere too.

    A passage has ``least`` words or more that are equal in lower case, whatever
    white space and line ends are between them; ``start`` and ``end`` are
    character offsets. Of each run of ``least`` words the first place by id and
    offset is ``kept``, but one that touches ``gone (id, start, end)``, text that
    is removed anyway, comes after all others. ``cluster`` names the kept passage
    that a passage repeats in whole or in part, and ``copies`` is how often its most common
    part occurs. Passages of one document overlap if their parts repeat different places.
    Rows that repeat an id must repeat its text and count as copies. Null and
    short texts have no passages. Rows without an id are left out.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    if gone is None:
        marked = docs.withColumn("gone", F.array().cast("array<struct<start:long,end:long>>"))
    else:
        marked = docs.join(gone.groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("gone")), "id", "left")
    segments = saved(_segments(marked, least), "passage-segments")
    kinds = segments.groupBy("run", "segment", "size").agg(
        F.count("*").alias("n"), F.min(F.struct("late", "id", "at")).alias("first"))
    runs = segments.groupBy("run").agg(F.count("*").alias("all"), (F.min("segment") == F.max("segment")).alias("settled")).where("all > 1")
    kinds = saved(kinds.join(runs, "run"), "segment-kinds")

    windows = saved(_opened(docs, kinds.where("not settled"), least), "passage-windows")
    common = windows.groupBy("window").agg(F.sum("n").alias("copies"), F.min(F.struct("late", "id", "at")).alias("first")).where("copies > 1")
    parts = windows.select("window", "segment", "place").join(common, "window").groupBy(
        "segment", F.col("first.id").alias("first_id"), (F.col("first.at") - F.col("place")).alias("first_at")).agg(
        F.min("place").alias("low"), F.max("place").alias("high"), F.max("copies").alias("copies"))
    whole = kinds.where("settled").select("segment", F.col("first.id").alias("first_id"), F.col("first.at").alias("first_at"),
                                          F.lit(0).cast("long").alias("low"), (F.col("size") - 1).alias("high"), F.col("n").alias("copies"))
    places = segments.select("segment", "id", "at").join(parts.unionByName(whole), "segment").select(
        "id", "first_id", (F.col("first_at") - F.col("at")).alias("shift"), (F.col("at") + F.col("low")).alias("low"),
        (F.col("at") + F.col("high")).alias("high"), "copies")

    # Parts that repeat one place and whose words touch are one passage.
    order = Window.partitionBy("id", "first_id", "shift").orderBy("low", "high")
    before = F.max("high").over(order.rowsBetween(Window.unboundedPreceding, -1))
    joined = places.withColumn("new", F.when(F.col("low") <= before + least, 0).otherwise(1)).withColumn("number", F.sum("new").over(
        order.rowsBetween(Window.unboundedPreceding, 0)))
    passages = saved(joined.groupBy("id", "first_id", "shift", "number").agg(
        F.min("low").alias("low"), F.max("high").alias("high"), F.max("copies").alias("copies")), "passages")
    own = (F.col("id") == F.col("first_id")) & (F.col("shift") == 0)
    kept = passages.where(own).withColumn("cluster", F.xxhash64("id", "low"))
    blocks = kept.select(F.col("id").alias("first_id"), F.col("low").alias("from"), F.col("high").alias("to"), "cluster",
                         F.explode(F.sequence(F.floor(F.col("low") / BLOCK), F.floor(F.col("high") / BLOCK))).alias("block"))
    others = passages.where(~own).withColumn("source", F.col("low") + F.col("shift")).withColumn("block", F.floor(F.col("source") / BLOCK))
    others = join_spread(others, blocks, "first_id", "block").where("source between from and to")
    columns = ["id", "low", "high", "cluster", "copies"]
    return _placed(docs, kept.select(*columns, F.lit(True).alias("kept")).union(others.select(*columns, F.lit(False))), least)
