"""License rules and personal data against examples and plain patterns. All names, numbers and addresses are made up."""

import itertools
import random
import re
import re._parser as parser
import time

import pytest

from linkrank.llm import licenses, personal_data


def texts_of(pattern):
    """Texts that a pattern of words, choices and optional parts matches: every choice, parts both left out and taken."""
    def several(items):
        options = []
        for kind, value in items:
            if kind == parser.LITERAL:
                options.append([chr(value)])
            elif kind == parser.IN:
                first = value[0]
                options.append([chr(v[1]) if v[0] == parser.LITERAL else chr(v[1][0]) if v[0] == parser.RANGE else "1" for v in value[:2]]
                               if first[0] not in (parser.CATEGORY, parser.NEGATE) else ["w"])
            elif kind == parser.BRANCH:
                options.append([t for branch in value[1] for t in several(branch)])
            elif kind == parser.SUBPATTERN:
                options.append(several(value[3]))
            elif kind in (parser.MAX_REPEAT, parser.MIN_REPEAT):
                low, _, inner = value
                options.append([""] * (low == 0) + several(inner)[:3])
            elif kind == parser.NOT_LITERAL:
                options.append(["w"])
            # Conditions on what stands around a match add no text.
        return ["".join(p) for p in itertools.islice(itertools.product(*options), 200)]

    return several(parser.parse(pattern))


def test_no_filter_blocks_a_rule():
    for label, keyword, _, _, pattern in licenses.signature_rules():
        examples = [t for t in texts_of(pattern) if re.fullmatch(f"(?:{pattern})", t)]
        assert examples, pattern
        for text in examples:
            assert keyword in text.split(), (label, keyword, text)
            assert re.search(licenses.GATE, text), (label, text)


STATEMENTS = {
    "Licensed under the Creative Commons Attribution License": "cc-by", "CC BY-NC-SA 4.0": "cc-by-nc-sa", "under the Beerware License": "beerware",
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": "cc-by-nc-sa", "Creative Commons Attribution-NoDerivatives": "cc-by-nd",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit",
    "Redistribution and use in source and binary forms, with or without\nmodification, are permitted": "bsd",
    "SPDX-License-Identifier: MPL-2.0": "mpl", "You may not use this file except in compliance with the License.": "apache",
    "a permission notice": "", "creative commons": "",
}


def test_statements_and_counted_phrases(spark):
    rng = random.Random(8)
    words = ["MIT", "mit", "license", "License,", "apache", "general", "public", "-", "é", "spdx"]
    texts = [*STATEMENTS, *(" ".join(rng.choices(words, k=60)) for _ in range(60)), None, ""]
    counted, found = licenses.license_statements(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    labels, places = {}, {}
    for r in found.collect():
        (places if r.phrase else labels).setdefault(r.id, []).append((r.start_word, r.label))
    for i, label in enumerate(STATEMENTS.values()):
        assert {name for _, name in labels.get(i, [])} == ({label} if label else set()), texts[i]
    sizes = {r.id: r.n_words for r in counted.collect()}
    for i, text in enumerate(texts):
        own = [w.lower() for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        assert sizes[i] == len(own)
        expected = [(at, label) for phrase, label in licenses.PHRASES.items() for at in range(len(own))
                    if own[at : at + len(phrase.split())] == phrase.split()]
        assert sorted(places.get(i, [])) == sorted(expected)


def patterns_by_hand(text):
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    def valid_card(number):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
        return 12 <= len(number) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: valid_card(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    found = [(m.start(), n, kind, m.end()) for n, (kind, (pattern, right)) in enumerate(kinds.items())
             for m in re.finditer(pattern, text) if right(m)]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_patterns_against_plain_search():
    rng = random.Random(1)
    pieces = ["a@b.c", "x", "@", ".", "+4", "10.0.0.1", "256", "-", " ", "(", ")", "4111 1111 1111 1111", "ä", "\n", "7", "00", "_%", "@d-e.fg"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 25)))
        assert personal_data.pattern_spans(text) == patterns_by_hand(text), text


@pytest.fixture(scope="module")
def weights():
    lines = [(line, personal_data.silver_spans(line)) for line in personal_data.EXAMPLES * 5]
    return personal_data.train([v for line in lines for v in personal_data.variants(*line)] + [(t, []) for t in personal_data.PLAIN_NUMBERS] * 5)


def test_disguised_addresses(weights):
    text = "write to alice (at) example.com or bob at mail dot org, we looked (at) it at noon dot"
    assert [text[a:b] for _, a, b in personal_data.decode(text, weights)] == ["alice (at) example.com", "bob at mail dot org"]


def test_an_entity_after_very_many_numbers_is_found(weights):
    text = "7 " * 300 + "call 030 1234567"
    assert text[-11:] in [text[a:b] for _, a, b in personal_data.decode(text, weights)]


def test_long_texts_without_blanks_take_seconds(weights):
    started = time.monotonic()
    for text in ("漢字" * 500_000, "a" * 1_000_000, "x@" * 100_000, "(at)" * 100_000):
        personal_data.pattern_spans(text)
        personal_data.decode(text, weights)
    assert time.monotonic() - started < 20
