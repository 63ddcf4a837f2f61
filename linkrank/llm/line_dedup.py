"""Repeated lines, also with small typing differences: a segment-partition edit join.

Lines at most ``t`` edits apart share one of ``t + 1`` segments of the shorter
line, at nearly the same place. Every distinct line is indexed under its segments
and probes for the substrings a partner of each possible length could have there;
only lines that meet are compared, with a bit-parallel edit distance that stops
outside the allowed band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.tables import connected_components, join_spread, saved, slices

#: Shortest line with one allowed edit, with two, and so on.
STEPS = (24, 64)


def allowed_edits(length: int) -> int:
    """Edits that a line of this length may differ by and still be a repeat."""
    return sum(length >= step for step in STEPS)


def segments(length: int, edits: int) -> list[tuple[int, int]]:
    """``start, length`` of the ``edits + 1`` nearly equal parts of a line."""
    parts = edits + 1
    size, longer = divmod(length, parts)
    out, at = [], 0
    for i in range(parts):
        own = size + (i >= parts - longer)
        out.append((at, own))
        at += own
    return out


def within(a: str, b: str, limit: int) -> bool:
    """Whether two texts are at most ``limit`` edits apart.

    Their equal ends are cut first. Each row of the edit table is two bit masks
    (where it steps up and down) over the shorter rest, and the walk ends as soon
    as the diagonal band's value can no longer come back under the limit.
    """
    if abs(len(a) - len(b)) > limit:
        return False
    ends = min(len(a), len(b))
    start = next((i for i in range(ends) if a[i] != b[i]), ends)
    a, b = a[start:], b[start:]
    ends = min(len(a), len(b))
    stop = next((i for i in range(ends) if a[-1 - i] != b[-1 - i]), ends)
    a, b = a[: len(a) - stop], b[: len(b) - stop]
    if len(a) > len(b):
        a, b = b, a
    if not a:
        return len(b) <= limit
    full, last = (1 << len(a)) - 1, 1 << (len(a) - 1)
    masks: dict[str, int] = {}
    for i, c in enumerate(a):
        masks[c] = masks.get(c, 0) | 1 << i
    up, down, distance = full, 0, len(a)
    for j, c in enumerate(b):
        same = masks.get(c, 0)
        cross = (((same & up) + up) ^ up) | same | down
        rise, fall = down | ~(cross | up) & full, up & cross
        distance += bool(rise & last) - bool(fall & last)
        if distance - (len(b) - 1 - j) > limit:
            return False
        rise = rise << 1 | 1
        up, down = (fall << 1 | ~(cross | rise)) & full, rise & cross & full
    return distance <= limit


def _lines(text: str | None) -> Iterator[tuple[int, str]]:
    """Number and content of every line with a visible character, its outer blanks cut."""
    return ((i, line) for i, raw in enumerate((text or "").split("\n")) if (line := raw.strip()))


def _node(line: str) -> int:
    return xxhash.xxh3_64_intdigest(line.encode("utf-8", "replace"))


def _signed(numbers: list[int]) -> pa.Array:
    return pa.array(np.array(numbers, np.uint64).view(np.int64))


def line_places(docs: DataFrame) -> DataFrame:
    """``id, line_no, node`` of every line with a visible character; equal lines have the same ``node``."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, numbers, nodes = [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                for i, line in _lines(text):
                    ids.append(doc)
                    numbers.append(i)
                    nodes.append(_node(line))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(numbers, pa.int64()), _signed(nodes)],
                                             ["id", "line_no", "node"])

    return docs.select("id", "text").mapInArrow(place, "id long, line_no long, node long")


def _distinct_lines(batches: Iterator[pa.RecordBatch], at_once: int = 500) -> Iterator[list[tuple[int, str]]]:
    """``node, line`` in groups of bounded size. A line that many documents share is given once per batch, not once per copy."""
    for batch in slices(batches):
        lines = {line for text in batch.column(0).to_pylist() for _, line in _lines(text)}
        nodes = [(_node(line), line) for line in sorted(lines)]
        for start in range(0, len(nodes), at_once):
            yield nodes[start : start + at_once]


def _line_texts(docs: DataFrame) -> DataFrame:
    """``node, line`` of all lines, most repeats left out."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _distinct_lines(batches):
            yield pa.RecordBatch.from_arrays([_signed([n for n, _ in group]), pa.array([t for _, t in group], pa.string())], ["node", "line"])

    return docs.select("text").mapInArrow(write, "node long, line string")


def _keys(line: str) -> Iterator[tuple[int, bool]]:
    """Hash of every index entry (True) and probe (False) of a line."""
    length, most = len(line), allowed_edits(len(line))

    def key(edits: int, partner: int, part: int, text: str) -> int:
        return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace"), edits << 40 | partner << 4 | part)

    # A longer partner decides how many edits are allowed.
    for edits in {allowed_edits(length + more) for more in range(len(STEPS) + 1)} - {0}:
        for part, (at, size) in enumerate(segments(length, edits)):
            yield key(edits, length, part, line[at : at + size]), True
    for partner in range(length - most, length + 1) if most else ():
        shift = length - partner
        for part, (at, size) in enumerate(segments(partner, most)):
            # Edits left and right of an equal segment add up to the limit at most.
            low = max(0, at - part, at + shift - (most - part))
            high = min(length - size, at + part, at + shift + (most - part))
            for start in range(low, high + 1):
                yield key(most, partner, part, line[start : start + size]), False


def _entries(docs: DataFrame) -> DataFrame:
    """``key, node, indexed`` for the lines that may have a partner with edits."""

    def list_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _distinct_lines(batches):
            keys, owners, indexed = [], [], []
            for node, line in group:
                found = list(_keys(line))
                keys += [k for k, _ in found]
                indexed += [i for _, i in found]
                owners += [node] * len(found)
            yield pa.RecordBatch.from_arrays([_signed(keys), _signed(owners), pa.array(indexed, pa.bool_())], ["key", "node", "indexed"])

    return docs.select("text").mapInArrow(list_keys, "key long, node long, indexed boolean")


def _profiled(lines: DataFrame) -> DataFrame:
    """``node, line, letters, pairs``: bit masks of which letters and letter pairs occur an odd number of times."""

    def odd(codes: np.ndarray) -> int:
        return int(np.packbits(np.bincount(codes & 63, minlength=64).astype(np.uint8) & 1).view(np.int64)[0])

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            codes = [np.frombuffer(t.encode("utf-32-le", "replace"), np.uint32).astype(np.int64) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([odd(c) for c in codes], pa.int64()),
                 pa.array([odd((c[:-1] * 37 + c[1:]) * 11 >> 2) for c in codes], pa.int64())], ["node", "line", "letters", "pairs"])

    return lines.mapInArrow(profile, "node long, line string, letters long, pairs long")


def _linked(pairs: DataFrame) -> DataFrame:
    """The ``a, b`` of ``pairs (a, b, s, t)`` whose texts are close enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)
            close = pa.array([within(s, t, allowed_edits(max(len(s), len(t)))) for s, t in texts], pa.bool_())
            yield batch.select([0, 1]).filter(close)

    return pairs.select("a", "b", "s", "t").mapInArrow(compare, "a long, b long")


def repeated_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", groups: DataFrame | None = None) -> DataFrame:
    """``id, line_no, cluster, copies, first_id, kept`` of every line that occurs more than once.

    Lines are compared without outer blanks. They repeat each other when they
    are at most ``allowed_edits`` edits apart, directly or through other lines.
    Only the first occurrence, by id and line number, is ``kept``. Blank lines
    and null texts are ignored. Repeated rows of a document count as copies.
    Rows without an id are left out.

    ``groups (id, component_id)`` may name documents of which only the one with
    ``id = component_id`` will stay. Then a line's first occurrence is sought among
    documents that stay, so it is not lost with a dropped one. The other documents
    of a group keep the lines that theirs keeps, and so remain alike.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    places = saved(line_places(docs), "lines")
    entries = _entries(docs)
    # One row per key and line; a copy of a line adds nothing.
    entries = saved(entries.groupBy("key", "node").agg(F.bool_or("indexed").alias("indexed"),
                                                       F.bool_or(~F.col("indexed")).alias("probes")), "line-keys")
    met = entries.groupBy("key").agg(F.count("*").alias("n"), F.count_if("indexed").alias("i")).where("n > 1 and i > 0")
    met = saved(entries.join(met.select("key"), "key"), "line-meetings")
    texts = saved(_profiled(_line_texts(docs).join(met.select("node").distinct().hint("shuffle_hash"),
                                                                       "node", "left_semi").dropDuplicates(["node"])), "line-texts")
    met = met.join(texts.select("node", "letters", "pairs"), "node")
    # One edit changes the parity of at most two letter counts and four letter-pair counts.
    most = len(STEPS)
    alike = (F.bit_count(F.col("x.letters").bitwiseXOR(F.col("y.letters"))) <= 2 * most) & (
        F.bit_count(F.col("x.pairs").bitwiseXOR(F.col("y.pairs"))) <= 4 * most)
    pairs = met.where("indexed").alias("x").join(met.where("probes").alias("y"), "key").where(
        (F.col("x.node") != F.col("y.node")) & alike).select(
        F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
    links = _linked(pairs.join(texts.select(F.col("node").alias("a"), F.col("line").alias("s")), "a")
                    .join(texts.select(F.col("node").alias("b"), F.col("line").alias("t")), "b"))
    clusters = connected_components(links).withColumnsRenamed({"id": "node", "component_id": "cluster"})
    placed = saved(places.join(clusters, "node", "left").withColumn("cluster", F.coalesce("cluster", "node")), "clustered-lines")
    own = placed.withColumn("owner", F.col("id"))
    if groups is not None:
        owners = groups.select("id", F.col("component_id").alias("owner"))
        own = placed.join(owners, "id", "left").withColumn("owner", F.coalesce("owner", "id"))
    place = F.struct((F.col("id") != F.col("owner")).alias("goes"), "id", "line_no", "owner")
    firsts = own.groupBy("cluster").agg(F.count("*").alias("copies"), F.min(place).alias("first")).where("copies > 1")
    stays = F.when(F.col("id") == F.col("owner"), place == F.col("first")).otherwise(F.col("first.owner") == F.col("owner"))
    return join_spread(own, firsts, "cluster").select(
        "id", "line_no", "cluster", "copies", F.col("first.id").alias("first_id"), stays.alias("kept"))


def without_repeats(docs: DataFrame, repeats: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with its columns, its texts without the lines that ``repeats`` does not keep."""
    place = docs.columns.index(text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column(place).to_pylist()
            for i, numbers in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
                if numbers and texts[i]:
                    gone = set(numbers)
                    texts[i] = "\n".join(line for n, line in enumerate(texts[i].split("\n")) if n not in gone)
            columns = batch.columns[:-1]
            columns[place] = pa.array(texts, batch.schema.field(place).type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1])

    gone = repeats.where("not kept").groupBy("id").agg(F.collect_set("line_no").alias("gone"))
    rows = docs.join(gone, docs[id_col] == gone["id"], "left").select(*[docs[c] for c in docs.columns], gone["gone"])
    return rows.mapInArrow(cut, docs.schema)
