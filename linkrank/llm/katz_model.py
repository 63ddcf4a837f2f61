"""Scoring texts with a Katz back-off language model.

The model predicts a token from the one before it. A pair seen in training gets
its Good-Turing discounted share of the context's count; an unseen one gets the
context's back-off weight times the token's own probability. The weight is set so
that every context's probabilities sum to exactly 1. A token's own probability is
its count plus 0.1 over all tokens; all unknown words share one such 0.1.

Pairs are dealt to parts of about ``PART_TOKENS`` tokens, so that neither pairs
nor tokens are ever sorted or joined row by row. A rare context has all its pairs
in one part. Those of a frequent context are dealt by the token, or by both words
if both are frequent. Each part is given the counts of the rare words it holds;
the frequent ones, of which there is a fixed number at most, are known everywhere.

Discounts need the counts of counts of the whole corpus. So the parts report how
often their pairs were seen, and scores are put together once all have done so.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.tables import saved, slices
from linkrank.llm.words import hash_words, mixed, words_of

#: Codes from here on are hashes of rare words; lower ones are places in the list of frequent words.
RARE = np.uint64(1 << 63)
START, END = RARE + np.uint64(1), RARE + np.uint64(2)
#: Tokens per part, and per block that is packed together.
PART_TOKENS, BLOCK_TOKENS = 3_000_000, 1_500_000
#: A word is frequent with at least this count and this share of all tokens; there can be no more than the share's inverse.
FREQUENT_COUNT, FREQUENT_SHARE = 1000, 1 / 65000
#: Counts up to the first are discounted; counts of counts up to the second are used to smooth them.
DISCOUNTED, SMOOTHED = 5, 10


class Words(NamedTuple):
    """What every task knows of the training texts' words."""

    tokens: int
    distinct: int
    ends: int
    frequent: np.ndarray  # sorted hashes, with the texts' beginning among them
    counts: np.ndarray  # their counts

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.frequent, hashes)
        at[at == len(self.frequent)] = 0
        return np.where(self.frequent[at] == hashes, at.astype(np.uint64), hashes)

    def own(self, counts: np.ndarray) -> np.ndarray:
        """The probability of words with these counts; all words' and one unknown word's sum to 1."""
        return (counts + 0.1) / (self.tokens + 0.1 * (self.distinct + 1))


def _hashes(text: str | None) -> np.ndarray:
    return hash_words(words_of(text)) | RARE


def count_words(docs: DataFrame) -> tuple[Words, DataFrame]:
    """Counts over the rows of ``docs (id, text, learn)`` to learn from, and the table ``word, n`` of all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t for t, learn in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True) if learn]
            words, n = np.unique(np.concatenate([*map(_hashes, texts), np.full(len(texts), END)]).astype(np.uint64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    table = saved(docs.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    end = int(END.view(np.int64))
    tokens, distinct, ends = table.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"),
                                       F.coalesce(F.sum(F.when(F.col("word") == end, F.col("n"))), F.lit(0))).first()
    found = table.where(F.col("n") >= max(FREQUENT_COUNT, tokens * FREQUENT_SHARE)).toArrow()
    # A text's beginning is a context as frequent as its end, and never a token itself.
    frequent = np.append(found["word"].to_numpy().view(np.uint64), START)
    order = np.argsort(frequent)
    return Words(tokens, distinct, ends, frequent[order], np.append(found["n"].to_numpy(), ends)[order].astype(float)), table


def discounts(seen: np.ndarray) -> np.ndarray:
    """Katz's factor for pairs seen 0, 1, ... ``DISCOUNTED`` times and more often, where it is 1.

    ``seen[r]`` pairs were seen r times. A power law through these numbers stands
    in for them in the Good-Turing estimates, so that factors rise with r and lie
    between 0 and 1 for a corpus of any size.
    """
    r = np.flatnonzero(seen[1:]) + 1
    slope = np.polyfit(np.log(r), np.log(seen[r]), 1, w=np.sqrt(seen[r]))[0] if len(r) > 1 else -2.0
    power = min(slope, -1.1) + 1
    r = np.arange(1, DISCOUNTED + 1)
    beyond = (DISCOUNTED + 1.0) ** power
    return np.concatenate(([1.0], ((1 + 1 / r) ** power - beyond) / (1 - beyond), [1.0]))


def _deal(context: np.ndarray, token: np.ndarray, parts: int) -> np.ndarray:
    key = np.where(context >= RARE, context, np.where(token >= RARE, token, context + mixed(token)))
    return (mixed(key) >> np.uint64(20)) % np.uint64(parts)


def _bytes(values: np.ndarray) -> bytes:
    """First bytes first, then all second ones and so on: mostly small numbers compress far better so."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _values(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


class Block(NamedTuple):
    """Some documents' pairs: one entry per token, with its document's place."""

    ids: np.ndarray
    learn: np.ndarray
    row: np.ndarray
    context: np.ndarray
    token: np.ndarray


def _blocks(batches: Iterator[pa.RecordBatch], words: Words) -> Iterator[Block]:
    def block() -> Block:
        sizes = np.array([len(h) for h in hashes])
        token = words.codes(np.concatenate(hashes))
        context = np.roll(token, 1)
        context[np.cumsum(sizes) - sizes] = words.codes(np.array([START]))[0]
        return Block(np.array(ids, np.int64), np.array(learn, bool), np.repeat(np.arange(len(ids), dtype=np.uint32), sizes), context, token)

    ids, learn, hashes, size = [], [], [], 0
    for batch in slices(batches):
        for doc, text, known in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            hashes.append(np.append(_hashes(text), END))
            ids.append(doc)
            learn.append(known)
            size += len(hashes[-1])
            if size >= BLOCK_TOKENS:
                yield block()
                ids, learn, hashes, size = [], [], [], 0
    if ids:
        yield block()


PACKED = {"ids": np.int64, "contexts": np.uint64, "context_pairs": np.uint32, "tokens": np.uint64, "pair_rows": np.uint32,
          "rows": np.uint32, "times": np.uint32}


def _packed(block: Block, parts: int) -> Iterator[list]:
    """One row per part with the block's pairs of it, each with its documents and how often it occurs there.

    Documents are numbered in the block, doubled, and odd if the model learns
    from them. The first row also holds their ids.
    """
    name = xxhash.xxh3_64_intdigest(block.ids.tobytes()) >> 1
    part = _deal(block.context, block.token, parts)
    order = np.lexsort((block.token, block.context, part))
    part, context, token, row = part[order], block.context[order], block.token[order], block.row[order]
    new_context = np.concatenate(([True], (context[1:] != context[:-1]) | (part[1:] != part[:-1])))
    new_pair = new_context | np.concatenate(([True], token[1:] != token[:-1]))
    first = np.flatnonzero(new_pair | np.concatenate(([True], row[1:] != row[:-1])))
    times = np.diff(np.append(first, len(row))).astype(np.uint32)
    part, context, token, row, new_context, new_pair = (x[first] for x in (part, context, token, row, new_context, new_pair))
    row = row * np.uint32(2) + block.learn[row]
    ids = block.ids
    ends = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
    for p in np.flatnonzero(np.diff(ends)):
        at = slice(ends[p], ends[p + 1])
        pair = np.flatnonzero(new_pair[at])
        of_context = np.flatnonzero(new_context[at][pair])
        columns = (ids, context[at][pair][of_context], np.diff(np.append(of_context, len(pair))), token[at][pair],
                   np.diff(np.append(pair, ends[p + 1] - ends[p])), row[at], times[at])
        yield [int(p), name, *[_bytes(c.astype(kind)) for c, kind in zip(columns, PACKED.values(), strict=True)]]
        ids = ids[:0]


#: What a context's back-off weight rests on: how many tokens followed it 1, 2, ... times, the
#: undiscounted counts of the others, and the own probabilities of all of them.
LEFT = [*[f"seen_{r}" for r in range(1, DISCOUNTED + 1)], "kept", "own"]
SCORES = {"ids": np.int64, "docs": np.uint32, "score": np.float64, "base": np.float64, "tokens": np.uint32, "known": np.uint32,
          **{f"times_{r}": np.uint32 for r in range(1, DISCOUNTED + 1)},
          "open_docs": np.uint32, "open_context": np.uint32, "open_times": np.uint32,
          "rare_docs": np.uint32, "rare_times": np.uint32, "rare_whole": np.float64, "rare_left": np.float64}


def _part_scores(table: pa.Table, rare: pa.Table, words: Words) -> pa.Table:
    """Score the tokens of one part, but for discounts and back-off weights.

    One row per block of documents holds what each of its documents got here, and
    its unseen pairs with their contexts. Further rows hold what frequent contexts'
    weights rest on, and under ``context`` -r how many pairs were seen r times.
    """
    held: dict[str, list] = {name: [] for name in ("context", "token", "pair", "row", "times")}
    blocks, pairs, sizes = [], 0, [0]
    for columns in table.select(["block", *PACKED]).to_pylist():
        b = {n: _values(columns[n], kind) for n, kind in PACKED.items()}
        held["context"].append(np.repeat(b["contexts"], b["context_pairs"]))
        held["token"].append(b["tokens"])
        held["pair"].append(np.repeat(np.arange(pairs, pairs + len(b["tokens"])), b["pair_rows"]))
        held["row"].append(b["rows"])
        held["times"].append(b["times"])
        blocks.append((columns["block"], columns["ids"]))
        pairs += len(b["tokens"])
        sizes.append(sizes[-1] + len(b["rows"]))
    if not blocks:
        return pa.schema(list(TYPES.items())).empty_table()
    context, token, pair, row, repeats = (np.concatenate(held.pop(n)) for n in list(held))
    # The same pair from several blocks becomes one.
    order = np.lexsort((token, context))
    context, token = context[order], token[order]
    new = np.concatenate(([True], (context[1:] != context[:-1]) | (token[1:] != token[:-1])))
    merged = np.empty(pairs, np.int64)
    merged[order] = np.cumsum(new) - 1
    context, token, pair = context[new], token[new], merged[pair]
    times = np.bincount(pair, repeats * (row & 1), len(token)).astype(np.int64)

    first = np.concatenate(([True], context[1:] != context[:-1]))
    group = np.cumsum(first) - 1
    context = context[first]
    frequent = context < RARE
    known = np.bincount(group, times)
    known[frequent] = words.counts[context[frequent].astype(np.int64)]
    count = np.zeros(len(token))
    count[token < RARE] = words.counts[token[token < RARE].astype(np.int64)]
    order = np.argsort(rare["word"].to_numpy().view(np.uint64))
    names, counts = rare["word"].to_numpy().view(np.uint64)[order], rare["n"].to_numpy()[order]
    if len(names):
        at = np.minimum(np.searchsorted(names, token), len(names) - 1)
        count = np.where(names[at] == token, counts[at], count)
    own = words.own(count)
    left = np.column_stack([*[np.bincount(group, times == r) for r in range(1, DISCOUNTED + 1)],
                            np.bincount(group, times * (times > DISCOUNTED)), np.bincount(group, own * (times > 0))])
    # A context that no discount may leave anything of saves one count for what it has not seen.
    whole = known + (frequent | (left[:, :DISCOUNTED].sum(1) == 0))
    score = np.where(times > 0, np.log10(np.maximum(times, 1)) - np.log10(whole)[group], np.log10(own))
    base, is_known = np.log10(own), count > 0

    found = []
    for (block, ids), a, b in zip(blocks, sizes, sizes[1:], strict=False):
        docs, doc = np.unique(row[a:b] >> 1, return_inverse=True)
        p, n = pair[a:b], repeats[a:b]
        size, seen = len(docs), times[p]
        out = {"docs": docs, "score": np.bincount(doc, score[p] * n, size), "base": np.bincount(doc, base[p] * n, size),
               "tokens": np.bincount(doc, n, size), "known": np.bincount(doc, is_known[p] * n, size)}
        out |= {f"times_{r}": np.bincount(doc, (seen == r) * n, size) for r in range(1, DISCOUNTED + 1)}
        split = frequent[group[p]]
        at = np.flatnonzero((seen == 0) & split)
        out |= {"open_docs": docs[doc[at]], "open_context": context[group[p[at]]], "open_times": n[at]}
        at = np.flatnonzero((seen == 0) & ~split)
        out |= {"rare_docs": docs[doc[at]], "rare_times": n[at], "rare_whole": whole[group[p[at]]], "rare_left": left[group[p[at]]].ravel()}
        found.append({"block": block, "ids": ids, **{name: _bytes(values.astype(SCORES[name])) for name, values in out.items()}})
    pairs_seen = np.bincount(np.minimum(times, SMOOTHED + 1), minlength=SMOOTHED + 2)[1:-1]
    schema = pa.schema(list(TYPES.items()))
    return pa.concat_tables([
        pa.Table.from_pylist(found, schema),
        pa.table({"context": context[frequent].astype(np.int64), **dict(zip(LEFT, left[frequent].T, strict=True))}),
        pa.table({"context": -np.arange(1, SMOOTHED + 1), LEFT[0]: pairs_seen.astype(float)}),
    ], promote_options="default").select(schema.names)


TYPES = {"block": pa.int64(), **{n: pa.binary() for n in SCORES}, "context": pa.int64(), **{n: pa.float64() for n in LEFT}}


def back_off_weights(left: np.ndarray, whole: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Log10 weights of contexts from rows of ``LEFT`` and their whole counts."""
    shares = (left[:, :DISCOUNTED] @ (factors[1:-1] * np.arange(1, DISCOUNTED + 1)) + left[:, DISCOUNTED]) / whole
    return np.log10(np.maximum(1e-12, 1 - shares) / np.maximum(1e-12, 1 - left[:, -1]))


def _block_scores(table: pa.Table, weights: np.ndarray, factors: np.ndarray) -> pa.Table:
    """``id, score, base, tokens, known`` of one block's documents, from all parts."""
    found = {n: np.concatenate([_values(b, kind) for b in table[n].to_pylist()]) for n, kind in SCORES.items() if n != "ids"}
    # Rows that repeat all ids of a block share its name; their ids are the same.
    ids = next(_values(b, np.int64) for b in table["ids"].to_pylist() if b)
    score = found["score"] + sum(np.log10(factors[r]) * found[f"times_{r}"] for r in range(1, DISCOUNTED + 1))
    rare = back_off_weights(found["rare_left"].reshape(-1, len(LEFT)), found["rare_whole"], factors)
    sums = {"score": np.bincount(found["docs"], score, len(ids))
            + np.bincount(found["open_docs"], weights[found["open_context"]] * found["open_times"], len(ids))
            + np.bincount(found["rare_docs"], rare * found["rare_times"], len(ids)),
            "base": np.bincount(found["docs"], found["base"], len(ids))}
    sums |= {n: np.bincount(found["docs"], found[n], len(ids)).astype(np.int64) for n in ("tokens", "known")}
    return pa.table({"id": ids, **sums})


def score_documents(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", learn_col: str = "learn") -> DataFrame:
    """``id, n_tokens, n_known, train_tokens, base_score, score`` of every distinct id of ``docs``.

    The model learns from the rows whose ``learn_col`` is true and scores all.
    ``score`` is the text's log10 probability with its end, ``base_score`` that of
    single words with 0.1 added to each count, and ``n_known`` the tokens seen in
    training. Null and empty texts consist of their end alone. The texts of rows
    that repeat an id add up. Rows without an id are left out.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(learn_col, F.lit(False)).alias("learn")).where("id is not null")
    spark = docs.sparkSession
    words, counts = count_words(docs)
    shared = spark.sparkContext.broadcast(words)
    all_tokens = docs.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0] / 5
    parts = max(1, round(all_tokens / PART_TOKENS))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, shared.value):
            columns = zip(*_packed(block, parts), strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64() if i < 2 else pa.binary()) for i, c in enumerate(columns)], ["part", "block", *PACKED])

    def rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, shared.value):
            rare = (block.token >= RARE) & (block.context >= RARE)
            part, word = _deal(block.context[rare], block.token[rare], parts), block.token[rare]
            away = part != _deal(word, word, parts)
            part, word = part[away], word[away]
            order = np.lexsort((part, word))
            part, word = part[order], word[order]
            new = np.ones(len(word), bool)
            new[1:] = (part[1:] != part[:-1]) | (word[1:] != word[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(part[new].astype(np.int64)), pa.array(word[new].view(np.int64))], ["part", "word"])

    def at_home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word = batch["word"].to_numpy().view(np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(_deal(word, word, parts).astype(np.int64)), *batch.columns], ["part", "word", "n"])

    def score(pairs: pa.Table, rare: pa.Table) -> pa.Table:
        return _part_scores(pairs, rare, shared.value)

    packed = docs.mapInArrow(pack, "part long, block long, " + ", ".join(f"{n} binary" for n in PACKED))
    # A word's count goes to its own part and to those of rare words before it. Rare words are in few
    # rows each, so the join has no hot keys; it and the removal of repeats share one shuffle.
    away = docs.mapInArrow(rare_words, "part long, word long").repartition("word").distinct()
    needed = away.join(counts.hint("shuffle_hash"), "word").select("part", "word", "n").union(
        counts.select("word", "n").mapInArrow(at_home, "part long, word long, n long"))
    kinds = {pa.int64(): "long", pa.float64(): "double", pa.binary(): "binary"}
    scored = saved(packed.groupBy("part").cogroup(needed.groupBy("part")).applyInArrow(
        score, ", ".join(f"{n} {kinds[t]}" for n, t in TYPES.items())), "part-scores")

    sums = scored.where("context is not null").groupBy("context").agg(*[F.sum(n).alias(n) for n in LEFT]).toArrow()
    place, left = sums["context"].to_numpy(), np.column_stack([sums[n].to_numpy() for n in LEFT])
    seen = np.zeros(SMOOTHED + 1)
    seen[-place[place < 0]] = left[place < 0, 0]
    factors = discounts(seen)
    weights = np.zeros(len(words.frequent))
    place, left = place[place >= 0], left[place >= 0]
    weights[place] = back_off_weights(left, words.counts[place] + 1, factors)
    backed_off = spark.sparkContext.broadcast((weights, factors))

    def close(table: pa.Table) -> pa.Table:
        return _block_scores(table, *backed_off.value)

    blocks = scored.where("block is not null").drop("context", *LEFT)
    return blocks.groupBy("block").applyInArrow(close, "id long, score double, base double, tokens long, known long").groupBy("id").agg(
        F.sum("tokens").alias("n_tokens"), F.sum("known").alias("n_known"), F.lit(words.tokens).cast("long").alias("train_tokens"),
        F.sum("base").alias("base_score"), F.sum("score").alias("score"))
