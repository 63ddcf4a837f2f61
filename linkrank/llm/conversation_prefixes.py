"""The trie of conversation beginnings, read off the sorted conversations.

Conversations that open with the same turns share the cost of processing them.
Every distinct beginning is a node of a trie; this module lists the nodes with
their members and with what sharing saves below them.

Each conversation becomes one string of fixed-width turn codes. The strings are
sorted over many tasks, and each task notes how many turns a conversation shares
with the one before it. A sparse table of minima over these numbers answers how
far a beginning reaches: every candidate searches its left and right end on its
own, by halving steps, so no stack of open nodes is carried along. Beginnings
that may cross the border of a task are those of its first and last conversation.
Only their sums go to one last task, which repeats the search over the borders.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.tables import saved

#: Bytes of a turn's code: the MD5 of role and text, then the size of the text.
_CODE = 24
#: Conversation ids that one list may span. Copies of a conversation are listed in such parts.
_IDS_TOGETHER = 100_000
_NO_ENDS = hashlib.sha256().hexdigest()

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")
_PART = f"block long, node long, parent long, edge boolean, inner boolean, path binary, {NODE}"


class Beginnings:
    """The distinct beginnings of sorted, distinct paths, in depth-first order.

    ``row`` and ``last`` are the first and last path that has the beginning,
    ``end`` is the node after its subtree, and ``parent`` the node one turn
    shorter (-1 for the root).
    """

    def __init__(self, paths: list[bytes]):
        n = len(paths)
        self.sizes = np.fromiter((len(p) // _CODE for p in paths), np.int64, n)
        self.starts = np.concatenate(([0], np.cumsum(self.sizes)))
        self.codes = np.frombuffer(b"".join(paths), ">u8").reshape(-1, _CODE // 8)
        self.shared = self._shared_with_previous(n)
        self._least = _minima(self.shared)
        counts = self.sizes - self.shared
        self.first_node = np.concatenate(([0], np.cumsum(counts)))
        self.row = np.repeat(np.arange(n), counts)
        self.depth = np.arange(len(self.row)) - self.first_node[self.row] + self.shared[self.row] + 1
        self.last = self._right_end(self.row, self.depth)
        self.end = self.first_node[self.last + 1]
        self.parent = np.where(self.depth > 0, self.node_of(self.row, self.depth - 1), -1)

    def _shared_with_previous(self, n: int) -> np.ndarray:
        """How many first turns each path shares with the one before; -1 for the first path."""
        row = np.repeat(np.arange(n), self.sizes)
        place = np.arange(len(row)) - self.starts[row]
        before = np.maximum(row - 1, 0)
        other = np.where((row > 0) & (place < self.sizes[before]), self.starts[before] + place, -1)
        same = (other >= 0) & (self.codes == self.codes[other]).all(1)
        shared = self.sizes.copy()
        np.minimum.at(shared, row[~same], place[~same])
        shared[0] = -1
        return shared

    def _right_end(self, row: np.ndarray, depth: np.ndarray) -> np.ndarray:
        at = row.copy()
        for k in reversed(range(len(self._least))):
            level = self._least[k]
            inside = at + 1 < len(level)
            at += np.where(inside & (level[np.minimum(at + 1, len(level) - 1)] >= depth), 1 << k, 0)
        return at

    def _left_end(self, row: np.ndarray, depth: np.ndarray) -> np.ndarray:
        at = row.copy()
        for k in reversed(range(len(self._least))):
            start = at - (1 << k) + 1
            at -= np.where((start > 0) & (self._least[k][np.maximum(start, 0)] >= depth), 1 << k, 0)
        return at

    def node_of(self, row: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The node of the first ``depth`` turns of path ``row``."""
        first = self._left_end(row, depth)
        return self.first_node[first] + depth - self.shared[first] - 1

    def below(self, values: np.ndarray) -> np.ndarray:
        """The sum of a value over each node's subtree."""
        total = np.concatenate(([0], np.cumsum(values)))
        return total[self.end] - total[:-1]

    def text_bytes(self) -> np.ndarray:
        """The size of each node's last text; 0 for the root."""
        at = self.starts[self.row] + self.depth - 1
        return np.where(self.depth > 0, self.codes[:, -1].astype(np.int64)[at], 0) if len(self.codes) else np.zeros(len(at), np.int64)


def _minima(values: np.ndarray) -> list[np.ndarray]:
    """Sparse table: level k holds the minimum of every 2^k values in a row."""
    levels = [values]
    while len(levels[-1]) > 1 << (len(levels) - 1):
        half = 1 << (len(levels) - 1)
        levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))
    return levels


def _least_between(levels: list[np.ndarray], first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The minimum of the values from ``first`` to ``last``, both included."""
    out = np.empty(len(first), levels[0].dtype)
    level = np.frexp(last - first + 1)[1] - 1
    for k in np.unique(level):
        at = level == k
        out[at] = np.minimum(levels[k][first[at]], levels[k][last[at] - (1 << int(k)) + 1])
    return out


def _batches(columns: dict[str, np.ndarray | list], schema: pa.Schema, rows: int = 20_000) -> Iterator[pa.RecordBatch]:
    table = pa.table({f.name: pa.array(columns[f.name], f.type) for f in schema}, schema)
    yield from table.to_batches(rows)


_ARROW_NODE = [("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
               ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string())]
_ARROW_PART = pa.schema([("block", pa.int64()), ("node", pa.int64()), ("parent", pa.int64()), ("edge", pa.bool_()),
                         ("inner", pa.bool_()), ("path", pa.binary()), *_ARROW_NODE])


def _masked(values: np.ndarray, known: np.ndarray) -> pa.Array:
    return pa.array(values, pa.int64(), mask=~known)


def _nodes_of_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of one range of the sorted paths.

    A node with ``edge`` may go on in the next range or come from the one before,
    so its sums are only this range's, without what other such nodes add.
    ``inner`` marks nodes whose parent is finished as well.
    """
    paths, counts, smallest, ends, copies = [], [], [], [], None
    for batch in batches:
        for path, n, first, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if paths and paths[-1] == path:
                copies.update(b",")
                counts[-1] += n
            else:
                if copies:
                    ends.append(copies.hexdigest())
                copies = hashlib.sha256()
                paths.append(path)
                counts.append(n)
                smallest.append(first)
            copies.update(ids.encode())
    if not paths:
        return
    ends.append(copies.hexdigest())
    trie = Beginnings(paths)
    rows = np.concatenate(([0], np.cumsum(counts)))
    n_convs = rows[trie.last + 1] - rows[trie.row]
    conv_id = _least_between(_minima(np.array(smallest, np.int64)), trie.row, trie.last)
    edge = (trie.row == 0) | (trie.last == len(paths) - 1)
    node = np.arange(len(edge))
    done = ~edge
    saving = np.where(done, (n_convs - 1) * trie.text_bytes(), 0)
    children = np.bincount(trie.parent[done], minlength=len(node))
    known = done & ~edge[trie.parent]
    whole = trie.depth == trie.sizes[trie.row]
    yield from _batches({
        "block": np.full(len(node), TaskContext.get().partitionId()), "node": node, "parent": trie.parent, "edge": edge, "inner": known,
        "path": [paths[r] if e and w else None for r, e, w in zip(trie.row.tolist(), edge.tolist(), whole.tolist(), strict=True)],
        "conv_id": conv_id, "depth": trie.depth, "parent_conv_id": _masked(conv_id[trie.parent], known), "n_convs": n_convs,
        "n_children": children, "n_leaves": trie.below(done & (trie.end == node + 1)), "saved_tokens": trie.below(saving),
        "ends_sha256": [ends[r] if w else _NO_ENDS for r, w in zip(trie.row.tolist(), whole.tolist(), strict=True)],
    }, _ARROW_PART)


def _nodes_across_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the parts of nodes at the borders, given in order of block and node.

    Returns every part with the node's smallest member; the first part of each
    node also has its other values, the rest have null.
    """
    received = list(batches)
    if not received:
        return
    parts = pa.Table.from_batches(received)
    part = {name: parts[name].to_numpy() for name in ("block", "node", "depth", "n_convs", "conv_id", "n_children", "n_leaves", "saved_tokens")}
    # A part stands on the next path that ends at or after it in its block.
    at, paths = np.empty(parts.num_rows, np.int64), []
    ending = parts["path"].to_pylist()
    for i in range(parts.num_rows):
        at[i] = len(paths)
        if ending[i] is not None:
            paths.append(ending[i])
    trie = Beginnings(paths)
    node = trie.node_of(at, part["depth"])

    def summed(name: str) -> np.ndarray:
        out = np.zeros(len(trie.row), np.int64)
        np.add.at(out, node, part[name])
        return out

    n_convs = summed("n_convs")
    conv_id = np.full(len(n_convs), np.iinfo(np.int64).max)
    np.minimum.at(conv_id, node, part["conv_id"])
    children = summed("n_children") + np.bincount(trie.parent[trie.parent >= 0], minlength=len(n_convs))
    leaves = summed("n_leaves") + trie.below(children == 0)
    saving = summed("saved_tokens") + trie.below((n_convs - 1) * trie.text_bytes())
    ends = [_NO_ENDS] * len(n_convs)
    for i, digest in zip(node.tolist(), parts["ends_sha256"].to_pylist(), strict=True):
        if digest != _NO_ENDS:
            ends[i] = digest
    first = np.zeros(len(node), bool)
    first[np.unique(node, return_index=True)[1]] = True
    yield from _batches({
        "block": part["block"], "node": part["node"], "parent": trie.parent[node], "edge": first, "inner": first,
        "path": [None] * len(node), "conv_id": conv_id[node], "depth": part["depth"],
        "parent_conv_id": _masked(conv_id[trie.parent[node]], trie.parent[node] >= 0),
        "n_convs": n_convs[node], "n_children": children[node], "n_leaves": leaves[node], "saved_tokens": saving[node],
        "ends_sha256": [ends[i] for i in node.tolist()],
    }, _ARROW_PART)


def paths_of(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """``conv_id, path``: the codes of each conversation's turns, one after the other."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    told = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    code = F.unhex(F.concat(told, F.lpad(F.hex(F.octet_length(text)), 16, "0")))
    rows = turns.select("conv_id", F.struct("turn", code.alias("code")).alias("turn"))
    if members is not None:
        rows = rows.union(members.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType)))
    in_order = F.transform(F.sort_array(F.collect_list("turn")), lambda t: F.hex(t["code"]))
    return rows.where("conv_id is not null").groupBy("conv_id").agg(F.unhex(F.array_join(in_order, "")).alias("path"))


def prefix_nodes(turns: DataFrame, members: DataFrame | None = None, turns_per_task: int = 500_000) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns (conv_id, turn, role, text)``.

    ``conv_id`` is the smallest conversation that begins so and ``depth`` the
    number of turns; the root has no turns and every conversation as a member.
    ``n_convs`` counts members, ``n_children`` and ``n_leaves`` the nodes one turn
    longer and the childless ones below (a childless node counts itself).
    ``saved_tokens`` sums, over the subtree, the bytes of each node's last text that
    its members after the first repeat. ``ends_sha256`` is the digest of the ids,
    ascending and comma-joined, of the members with no further turn.

    Turns are ordered by ``turn``, null first, and equal ones by their code. A null
    role or text is an empty one. Rows without a conversation id are ignored, other
    columns too. ``members (conv_id)`` may name conversations that have no turns.
    Without any conversation there is no node.
    """
    together = F.floor(F.col("conv_id") / _IDS_TOGETHER)
    paths = saved(paths_of(turns, members).groupBy("path", together.alias("ids_from")).agg(
        F.count("*").alias("n"), F.min("conv_id").alias("first"), F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"),
    ).drop("ids_from"), "conversation-paths")
    count = paths.agg(F.sum(F.length("path"))).first()[0] or 0
    blocks = max(int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")), count // (_CODE * turns_per_task) + 1)
    parts = saved(paths.repartitionByRange(blocks, "path").sortWithinPartitions("path", "first").mapInArrow(_nodes_of_block, _PART),
                  "conversation-nodes")
    borders = saved(parts.where("edge").repartition(1).sortWithinPartitions("block", "node").mapInArrow(_nodes_across_blocks, _PART),
                    "border-nodes")
    columns = [c.split()[0] for c in NODE.split(", ")]
    named = borders.select("block", F.col("node").alias("parent"), F.col("conv_id").alias("found"))
    open_ends = parts.where("not edge and not inner").join(named, ["block", "parent"]).withColumn("parent_conv_id", F.col("found"))
    return parts.where("inner").select(columns).union(open_ends.select(columns)).union(borders.where("edge").select(columns))
