"""The corpus operators on small made-up documents, against brute force.

Every table has the odd rows: null and empty texts, one very long text, repeated
rows, and extra columns named like the operators' own.
"""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from linkrank.llm import (
    decontamination,
    katz_model,
    licenses,
    line_dedup,
    mixing,
    near_duplicates,
    paragraph_dedup,
    personal_data,
    quality,
    queries,
    shared_passages,
)
from linkrank.llm.tables import connected_components
from linkrank.llm.words import shingle_set

SCHEMA = "doc_id long, text string, id long, node string, label string, probability double, source string, lang string"


def table(spark, texts):
    rows = [(i, t, 7, "n", "l", 0.1, f"s{(i or 0) % 2}", None if i == 3 else "en") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = [a + b for a, b in itertools.product("bcdfgklmnprst", "aeiou")]

    def prose(n):
        return " ".join(rng.choice(words) + rng.choice(words) for _ in range(n))

    base = prose(120).split()
    out = [None, "", "  \n ", "one", prose(30_000), " ".join(base), " ".join(base)]
    for edits in (1, 2, 3, 5, 8, 13):
        copy = list(base)
        for i in rng.sample(range(len(copy)), edits):
            copy[i] = prose(1)
        out.append(" ".join(copy))
    out += [prose(rng.randint(2, 200)) for _ in range(30)]
    return list(enumerate(out)) + [(5, out[5]), (None, out[5])]


def components(ids, linked):
    own = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(own[a], own[b])
            if own[a] != low or own[b] != low:
                own[a] = own[b] = low
                changed = True
    return own


def test_connected_components(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(1000, 1060)] + [(5, None)]
    got = {r.id: r.component_id for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    links = [e for e in edges if None not in e and e[0] != e[1]]
    assert got == components({i for e in links for i in e}, links)


@pytest.mark.parametrize("short_list", [200, 2])
def test_near_duplicates(spark, texts, short_list):
    sets = {i: set(shingle_set(t, 3).tolist()) for i, t in texts if i is not None}
    linked = [(a, b) for a, b in itertools.combinations(sets, 2)
              if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    found = near_duplicates.near_duplicates(table(spark, texts), words=3, similarity=0.85, short_list=short_list).collect()
    assert len(found) == len(sets) and len(linked) >= 4
    assert {r.id: r.component_id for r in found} == components(sets, linked)
    assert all(r.n_shingles == len(sets[r.id]) for r in found)
    assert near_duplicates.near_duplicates(table(spark, texts).limit(0)).count() == 0


def test_required_overlap_is_safe():
    rng = np.random.default_rng(1)
    shared = rng.binomial(64, 0.85, 1_000_000)
    assert (shared < near_duplicates.required_overlap(0.85, 64)).mean() < 1e-4


def test_sketches_estimate_short_documents(spark):
    """The estimate comes from the smallest hashes of the union, for sets just larger than a sketch too."""
    rng = random.Random(7)
    docs = []
    for i in range(0, 400, 2):
        text = [f"w{rng.randrange(10**6)}" for _ in range(rng.randint(82, 152))]
        docs += [(i, " ".join(text)), (i + 1, " ".join(text[: 2 + math.ceil(0.8 * (len(text) - 2))]))]
    reps = near_duplicates.sketches(spark.createDataFrame(docs, "id long, text string"), 3, 64)
    pairs = spark.createDataFrame([(i, i + 1) for i in range(0, 400, 2)], "a long, b long")
    got = {r.a: r.estimate for r in near_duplicates._estimated(pairs, reps, 0.01, 64).collect()}
    sets = [shingle_set(t, 3) for _, t in docs]
    for i in range(0, 400, 2):
        union = np.union1d(sets[i], sets[i + 1])[:64]
        assert got[i] == np.isin(union, np.intersect1d(sets[i], sets[i + 1])).mean()


def katz_scores(docs):
    """Log10 probabilities by a plain Katz model, from counts in dictionaries, and those of single words."""
    tokens = {i: [*(text or "").lower().split(), "</s>"] for i, text, _ in docs}
    words, pairs = Counter(), Counter()
    for i, _, learn in docs:
        if learn:
            words.update(tokens[i])
            pairs.update(zip(["<s>", *tokens[i]], tokens[i], strict=False))
    whole = sum(words.values()) + 0.1 * (len(words) + 1)
    seen = np.bincount([min(n, katz_model.SMOOTHED + 1) for n in pairs.values()], minlength=katz_model.SMOOTHED + 2)[:-1]
    factors = katz_model.discounts(seen)
    followers = {}
    for (a, b), n in pairs.items():
        followers.setdefault(a, {})[b] = n

    def chance(a, b):
        after = followers.get(a, {})
        total = sum(after.values())
        often = a == "<s>" or words[a] >= max(katz_model.FREQUENT_COUNT, sum(words.values()) * katz_model.FREQUENT_SHARE)
        total += often or min(after.values(), default=9) > katz_model.DISCOUNTED
        shares = {w: factors[min(n, katz_model.DISCOUNTED + 1)] * n / total for w, n in after.items()}
        left = (1 - sum(shares.values())) / (1 - sum((words[w] + 0.1) / whole for w in after))
        return shares[b] if b in after else left * (words[b] + 0.1) / whole

    for a in ["<s>", "never seen", *list(followers)[:20]]:
        assert sum(chance(a, b) for b in [*words, "never seen"]) == pytest.approx(1)
    return {i: (sum(np.log10(chance(a, b)) for a, b in zip(["<s>", *t], t, strict=False)),
                sum(np.log10((words[b] + 0.1) / whole) for b in t)) for i, t in tokens.items()}


@pytest.mark.parametrize(("frequent", "part_tokens"), [(1000, 10**6), (1000, 500), (60, 500), (1, 300)])
def test_katz_scores_against_brute_force(spark, monkeypatch, frequent, part_tokens):
    """The same for any number of parts, and whether words count as frequent or rare."""
    monkeypatch.setattr(katz_model, "FREQUENT_COUNT", frequent)
    monkeypatch.setattr(katz_model, "PART_TOKENS", part_tokens)
    monkeypatch.setattr(katz_model, "BLOCK_TOKENS", part_tokens // 3)
    rng = random.Random(2)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(4000)]
    docs = [(i, " ".join(words[40 * i : 40 * i + rng.randint(1, 40)]), i % 4 > 0) for i in range(100)]
    docs += [(200, None, False), (201, "", None), (202, "W1 " * 300 + "unheard of", False), (203, "w1 w2 " * 200, True)]
    wanted = katz_scores(docs)
    got = {r.id: r for r in katz_model.score_documents(spark.createDataFrame(docs, "doc_id long, text string, learn boolean")).collect()}
    assert got.keys() == wanted.keys()
    for i, (score, base) in wanted.items():
        assert (got[i].score, got[i].base_score) == (pytest.approx(score), pytest.approx(base))
    assert (got[200].n_tokens, got[202].n_tokens, got[202].n_known) == (1, 303, 301)


def test_katz_model_of_nothing(spark):
    docs = spark.createDataFrame([(1, "a b", False), (None, "a b", True)], "doc_id long, text string, learn boolean")
    row = katz_model.score_documents(docs).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.score) == (3, 0, 0, pytest.approx(0))
    assert katz_model.score_documents(docs.limit(0)).count() == 0


def test_katz_discounts_rise_with_the_count():
    for seen in ([0] * 11, [0, 9, *[0] * 9], [0, 5, 9, 1, 7, *[0] * 6], [0, 1000, 300, 150, 90, 60, 40, 30, 25, 20, 15]):
        factors = katz_model.discounts(np.array(seen))
        assert (np.diff(factors[1:]) > 0).all() and factors[1] > 0 and factors[-1] == 1


def test_repeated_paragraphs(spark):
    rng = random.Random(4)
    passage = [f"w{rng.randrange(500)}" for _ in range(60)]
    near = passage[:30] + ["changed"] + passage[31:]
    other = [f"v{i}" for i in range(60)]
    docs = [(1, "short line\n" + " ".join(passage)), (2, " ".join(passage) + "\nshort line"), (3, "x\n" + " ".join(near)),
            (4, " ".join(other)), (5, None), (6, ""), (None, " ".join(passage))]
    got = paragraph_dedup.repeated_paragraphs(table(spark, docs)).collect()
    assert sorted((r.id, r.start, r.kept, r.copies) for r in got) == [(1, 11, True, 3), (2, 0, False, 3), (3, 2, False, 3)]
    assert all(dict(docs)[r.id][r.start : r.end].startswith(passage[0]) for r in got)
    assert paragraph_dedup.repeated_paragraphs(table(spark, docs).limit(0)).count() == 0


def test_similar_paragraphs_against_brute_force(spark):
    """Clusters of edited, cut and repeated lines are those of comparing every pair on its full sets."""
    rng = random.Random(9)
    lines = []
    for _ in range(40):
        line = [f"w{rng.randrange(3000)}" for _ in range(rng.randint(15, 90))]
        for edits in (0, 0, 1, 2, 3):
            copy = list(line)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"v{rng.randrange(3000)}"
            lines.append(" ".join(copy[: max(15, len(copy) - 2 * edits)]))
    rng.shuffle(lines)
    docs = [(i, "\n".join(lines[i : i + 4])) for i in range(0, len(lines), 4)]
    places = {(i, sum(len(x) + 1 for x in lines[i : i + n])): lines[i + n] for i in range(0, len(lines), 4) for n in range(4)}
    sets = {place: set(shingle_set(line, 5).tolist()) for place, line in places.items()}
    linked = [(a, b) for a, b in itertools.combinations(sorted(sets), 2) if 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b])]
    wanted = components(sets, linked)
    found = {}
    for r in paragraph_dedup.repeated_paragraphs(table(spark, docs)).collect():
        found.setdefault(r.cluster, {})[r.id, r.start] = r.kept
    assert all(sum(group.values()) == 1 and group[min(group)] for group in found.values())
    firsts = list(wanted.values())
    assert {place: min(group) for group in found.values() for place in group} == {p: c for p, c in wanted.items() if firsts.count(c) > 1}


def test_passages_inside_longer_texts(spark, scratch):
    """Every word of every run of 50 words that stands in two places is reported, and one copy stays."""
    rng = random.Random(12)

    def prose(n):
        return [f"\u00e4{rng.randrange(5000)}" for _ in range(n)]

    shared, short, common = prose(130), prose(49), prose(50)
    texts = [prose(90) + shared + prose(70), prose(200) + shared[:80] + prose(40) + short, prose(10) + shared[60:] + prose(300) + short,
             common + prose(5), prose(7) + common, prose(30) + shared[20:75] + common + prose(9), ["same"] * 120, prose(49)]
    # Lines of eight words, so that no line is a paragraph; one text is a single line.
    docs = [(i, " ".join(w + ("\n" if i and n % 8 == 7 else "") for n, w in enumerate(t))) for i, t in enumerate(texts)]
    table(spark, [*docs, (20, None), (21, ""), (None, docs[0][1])]).write.parquet(f"{scratch}/documents.parquet")
    got = queries.repeated_passages(spark, scratch).collect()

    seen = {}
    for i, t in enumerate(texts):
        for at in range(len(t) - 49):
            seen.setdefault(tuple(t[at : at + 50]), []).append((i, at))
    wanted = {kept: {(i, at + n) for places in seen.values() if len(places) > 1 for i, at in (places[:1] if kept else places[1:])
                     for n in range(50)} for kept in (True, False)}
    for kept in (True, False):
        found = set()
        for r in got:
            if r.kept == kept:
                text = docs[r.doc_id][1]
                first = len(text[: r.start].split())
                assert len(text[r.start : r.end].split()) == r.n_words >= 50
                found |= {(r.doc_id, first + n) for n in range(r.n_words)}
        assert found == wanted[kept]
    assert {r.cluster for r in got if not r.kept} <= {r.cluster for r in got if r.kept}
    assert [(r.start, r.n_words) for r in got if r.doc_id == 1] == [(docs[1][1].index(shared[0]), 80)]
    assert shared_passages.shared_passages(table(spark, docs).limit(0)).count() == 0


def test_repeated_lines(spark):
    line = "a line of boilerplate that is long enough for two typing errors to pass"
    docs = [(1, f"one\n{line}\nend of one"), (2, f"{line.replace('boiler', 'boyler')}\nsomething else\n\n" + "y" * 90),
            (3, f"  {line}x\nanother thing\n" + "z" * 90), (4, line.replace("errors", "erors") + "qqqq"), (5, None), (6, "\n\n"), (None, line)]
    df = table(spark, docs)
    found = line_dedup.repeated_lines(df)
    assert sorted((r.id, r.line_no, r.first_id, r.kept) for r in found.collect()) == [(1, 1, 1, True), (2, 0, 1, False), (3, 0, 1, False)]
    cut = line_dedup.without_repeats(df, found)
    assert cut.columns == df.columns
    after = {r.doc_id: r.text for r in cut.collect()}
    assert after[1] == docs[0][1] and after[2].startswith("something else") and after[3].startswith("another") and after[5] is None
    assert line_dedup.repeated_lines(df.limit(0)).count() == 0


def test_pipeline_cuts_texts_made_of_boilerplate(spark):
    """Only lines from a near copy stay; a text whose other lines come from several documents loses them."""
    def line(name):
        return " ".join(f"{name}{n}" for n in range(12))

    docs = [(1, "\n".join(map(line, "abc"))), (2, "\n".join(map(line, "def"))), (4, "\n".join(map(line, "adg"))),
            (5, "\n".join(map(line, "ahijklmn"))), (6, "\n".join(map(line, "ahijklmn")) + " more"), (7, None)]
    cut = corpus_pipeline.drop_repeated_lines(spark, table(spark, docs).withColumn("n_chars", F.lit(0).cast("long")), "")
    after = {r.doc_id: r.text for r in cut.collect()}
    rest = "\n".join(map(line, "hijklmn"))
    assert after == {1: docs[0][1], 2: docs[1][1], 4: line("g"), 5: rest, 6: rest + " more", 7: None}
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, cut, "").collect()) == [1, 2, 4, 5, 7]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_bounded_edit_distance_and_segments():
    rng = random.Random(1)
    for _ in range(3000):
        a = [rng.choice("abc ") for _ in range(rng.choice([0, 3, 23, 24, 40, 63, 64, 66]))]
        b = list(a)
        for _ in range(rng.randint(0, 4)):
            at = rng.randrange(len(b) + 1)
            b[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "b"])
        a, b = sorted(("".join(a), "".join(b)), key=len)
        distance = edits(a, b)
        assert all(line_dedup.within(a, b, limit) == (distance <= limit) for limit in range(4))
        if 0 < distance <= line_dedup.allowed_edits(len(b)):
            assert {k for k, indexed in line_dedup._keys(a) if indexed} & {k for k, indexed in line_dedup._keys(b) if not indexed}


def test_personal_data(spark):
    # Made-up contact details and credentials.
    known = "mail a.b@c.example.com_d@e.org or +1 (253) 555-8013, host 10.0.0.1 not 10.0.0.256, card 4111 1111 1111 1111"
    docs = [(i, f"{known.replace('253', str(300 + 7 * i))} and 4 more\npassword=abc{i}def45678 and token = \"9f8e7d6c5b4a{i}\"") for i in range(40)]
    docs += [(50, None), (51, ""), (52, "1" * 50_000 + "@" * 50), (53, "call (253) 555-8013 now"), (None, known)]
    df = table(spark, docs)
    got = {r.id: r.spans for r in personal_data.personal_data(df, personal_data.train_on(df)).collect()}
    fixed = [(s.kind, known[s.start : s.end]) for s in got[None] if s.fixed]
    assert fixed == [("email", "a.b@c.example.com"), ("email", "_d@e.org"), ("phone", "+1 (253) 555-8013"), ("ip", "10.0.0.1"),
                     ("card", "4111 1111 1111 1111")]
    assert [s.kind for s in got[3] if not s.fixed] == ["secret", "secret"]
    assert [s.kind for s in got[53]] == ["phone"] and got[50] == got[51] == []


def test_quality_learns_structure(spark, texts):
    rng = random.Random(9)
    words = [w for t in texts[20:40] for w in t[1].split()]
    good = [" ".join(rng.choice(words) for _ in range(60)) for _ in range(240)]
    bad = [" ".join(w + rng.choice(["###", "$$$"]) for w in t.split()) for t in good[:120]]
    rows = [(t, 1) for t in good[120:]] + [(t, 0) for t in bad]
    model = quality.train_on(spark.createDataFrame(rows[::2] + [("x", None)], "text string, quality int"))
    held = [(model.score(*quality.features(t)), label) for t, label in rows[1::2]]
    assert sum((s >= 0.5) == (y == 1) for s, y in held) >= 0.95 * len(held)
    df = table(spark, texts)
    scores = quality.score_documents(df, model).collect()
    assert len(scores) == len(texts) and all(0 <= r.score <= 1 for r in scores)
    assert quality.keep_good(df, model, 0.0).count() == len(texts) and quality.keep_good(df, model, 0.0).columns == df.columns
    number, value = quality.features(good[0])
    pairs = sum(model.factors[a] @ model.factors[b] * x * y for (a, x), (b, y) in itertools.combinations(list(zip(number, value)), 2))
    exact = 1 / (1 + np.exp(-(value @ model.weights[number] + pairs)))
    assert abs(exact - model.score(number, value)) < 1e-4


def test_licenses(spark):
    docs = [(1, "Licensed under the Apache License, Version 2.0.\nAnd MIT-License MIT license"), (2, "permit licenses, mit licensed"),
            (3, None), (4, ""), (5, "x " * 30_000 + "GNU Lesser General Public License v3"), (6, "SPDX-License-Identifier: MIT"),
            (1, "Licensed under the Apache License, Version 2.0.\nAnd MIT-License MIT license"), (None, "mit license")]
    words, found = licenses.license_statements(table(spark, docs))
    assert sorted((r.id or 0, r.n_words) for r in words.collect()) == [(0, 2), (1, 13), (1, 13), (2, 4), (3, 0), (4, 0), (5, 30_006), (6, 4)]
    rows = found.collect()
    assert sorted((r.id, r.label, r.start_word) for r in rows if r.phrase) == [
        (1, "apache", 3), (1, "mit", 9), (1, "mit", 11), (5, "gpl", 30_002)]
    # The full statement stays; the license's name inside it is suppressed.
    assert [(r.label, r.start_word, r.end_word) for r in rows if r.id == 1 and r.label == "apache" and not r.phrase] == [("apache", 0, 8)]
    assert {r.label for r in rows if r.id == 5 and not r.phrase} == {"lgpl"} and {r.label for r in rows if r.id == 6} == {"mit"}
    assert len(licenses.signature_rules()) > 200


def test_mixing_meets_targets(spark):
    rng = random.Random(6)
    rows = [(i, "w " * rng.randint(5, 15), f"s{min(2, int(rng.expovariate(1)))}", rng.choice(["en", "en", "en", "de"])) for i in range(6000)]
    rows += [(7000, None, "s0", None), (7001, "", None, "en"), (None, "w w", "s1", "en")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").withColumn("tokens", F.lit("clash"))
    got = mixing.mix_documents(df, targets={"source": {"s0": 0.4, "s1": 0.3, "s2": 0.3}, "lang": {"en": 0.5, "de": 0.5}}, keep=0.2)
    assert got.count() == len(rows)
    kept = got.where("kept")
    total = kept.agg(F.sum("tokens")).first()[0]
    for name, value, share in (("source", "s0", 0.4), ("source", "s2", 0.3), ("lang", "de", 0.5)):
        assert abs(kept.where(F.col(name) == value).agg(F.sum("tokens")).first()[0] / total - share) < 0.05
    assert abs(total / got.agg(F.sum("tokens")).first()[0] - 0.2) < 0.03
    assert {r.document.doc_id for r in kept.collect()} == {r.document.doc_id for r in kept.collect()}
    assert mixing.mix_documents(df.limit(0), targets={"source": 0.5, "lang": 0.5}).count() == 0


def test_decontamination(spark, texts):
    rng = random.Random(8)
    item = [f"Word{i}," for i in range(20)]
    benchmark = spark.createDataFrame([("i1", " ".join(item)), ("i10", "only five words in it"), ("i2", " ".join(item[3:])), ("i3", None),
                                       ("i4", "?!"), (None, "nameless item here")], "item_id string, text string")
    docs = [*texts, (100, "start " + " - ".join(item[2:17]).upper() + " end " + "pad " * 10), (101, " ".join(item[:12])),
            (102, "x only FIVE words in it! " + "y " * 200), (103, "a nameless item here")]
    rng.shuffle(docs)
    df = table(spark, docs)
    got = {r.id: r for r in decontamination.benchmark_hits(df, benchmark).collect()}
    text = dict(docs)[100]
    assert (got[100].n_words, got[100].n_hit, got[100].items) == (27, 15, ["i1", "i2"])
    assert [text[s.start : s.end] for s in got[100].spans] == [text[6 : text.index(" end") - 1]]
    assert got[101].n_hit == 0 and got[102].items == ["i10"] and got[103].n_hit == 3 and got[103].items == []
    clean = decontamination.keep_clean(df, benchmark)
    assert clean.columns == df.columns and clean.count() == len(docs) - 2
    with pytest.raises(ValueError):
        decontamination.benchmark_hits(df, benchmark, max_benchmark_chars=10)
