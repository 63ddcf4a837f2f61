"""Personal data in texts: fixed patterns, and a semi-Markov random field for the rest.

Patterns find e-mail addresses, IP addresses, card numbers and international
phone numbers. A semi-Markov conditional random field then labels whole spans
of tokens: it scores each candidate segment by features of the entire span
(digits, separators, checksum, the word before) and picks boundaries and types
together by dynamic programming, with segments of at most ``LONGEST`` tokens.
It adds what the patterns miss, such as national phone numbers, written-out
addresses and passwords, and never removes a pattern's span.

Tokens are separated by white space. The model reads the text around tokens with
a digit, an at sign or an equals sign, and around a written-out "at" ("ann (at)
example.org", "ann at example dot org"). Entities begin and end there, so a text
costs one search for these signs, also when it has no white space.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.tables import slices

KINDS = ["email", "ip", "card", "phone"]
#: All entity types of the model; the last is for passwords, tokens and keys.
TYPES = [*KINDS, "secret"]
LONGEST = 5

_LOCAL, _DOMAIN = r"[A-Za-z0-9._%+-]+", r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_EMAIL = re.compile(f"{_LOCAL}@{_DOMAIN}")
#: Inside a run of address characters nothing new can start, which keeps long runs linear.
_EMAIL_START = re.compile(f"(?<![A-Za-z0-9._%+-]){_LOCAL}@{_DOMAIN}")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SIGN = re.compile(r"[0-9@=]")
#: "at" in brackets, or before a name with a written-out dot, and the name that follows.
_WRITTEN_AT = re.compile(r"(?i)[\[({]at[\])}]\s{0,3}\S{1,80}(?:\s[\[({]?dot[\])}]?\s\S{1,80})?|(?<=\s)at\s\S{1,80}\s[\[({]?dot[\])}]?\s\S{1,80}")
#: A whole address in such a form.
_DISGUISED = re.compile(r"(?i)[\w.%+-]+\s?(?:[\[({]at[\])}]|(?<=\s)at(?=\s))\s?[\w-]+(?:(?:\.|\s[\[({]?dot[\])}]?\s)[\w-]+)+")
_BLANK = re.compile(r"\s")
_TOKEN = re.compile(r"\S+")
_EDGE = "\"'<>,;:!?.*[]{}"
_WORDS_BEFORE = {"password": 0, "passwd": 0, "pwd": 0, "token": 0, "secret": 0, "api_key": 0, "apikey": 0, "key": 0,
                 "phone": 1, "tel": 1, "call": 1, "fax": 1, "mobile": 1, "card": 2, "visa": 2, "mail": 3, "email": 3,
                 "e-mail": 3, "ip": 4, "host": 4, "version": 5, "year": 5, "page": 5, "no": 5}

Span = tuple[str, int, int]


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[re.Match]:
    at = 0
    # Right after an address a new one may start within the same run of characters.
    while found := (_EMAIL.match(text, at) if at else None) or _EMAIL_START.search(text, at):
        yield found
        at = found.end()


def pattern_spans(text: str) -> list[Span]:
    """``kind, start, end`` of every fixed pattern, leftmost and without overlap per kind."""
    spans = [("email", *m.span()) for m in _emails(text)] if "@" in text else []
    if _SIGN.search(text):
        spans += [("ip", *m.span()) for m in _IP.finditer(text)
                  if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        spans += [("card", *m.span()) for m in _CARD.finditer(text)
                  if 12 <= len(d := digits_of(m[0])) <= 19 and luhn(d)]
        if "+" in text:
            spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return in_order(spans)


def in_order(spans) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], TYPES.index(s[0]), s[2]))


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _last_token(text: str, low: int, at: int) -> int:
    """Where the token starts that ends right before ``at``, not before ``low``."""
    piece = text[low:at]
    return at if not piece or piece[-1].isspace() else at - len(piece.rsplit(None, 1)[-1])


def _marked(text: str) -> Iterator[tuple[int, int]]:
    """Ranges of whole tokens in which entities may begin and end, in order and apart."""
    at = 0
    written_out = _WRITTEN_AT.search(text) if "at" in text or "AT" in text or "At" in text else None
    sign = _SIGN.search(text)
    while sign or written_out:
        first = min((m for m in (sign, written_out) if m), key=lambda m: m.start())
        start = _last_token(text, at, first.start())
        if first is written_out and start == first.start():
            # The name stands before the blank.
            start = _last_token(text, at, at + len(text[at:start].rstrip()))
        blank = _BLANK.search(text, first.end())
        end = blank.start() if blank else len(text)
        yield start, end
        at = end
        sign = _SIGN.search(text, at) if sign and sign.start() < at else sign
        written_out = _WRITTEN_AT.search(text, at) if written_out and written_out.start() < at else written_out


def windows(text: str, around: int = 2) -> Iterator[tuple[list[tuple[int, int]], list[bool]]]:
    """Offsets of the tokens in and before each marked range, and whether an entity may begin or end there.

    Windows that touch are one, however long.
    """
    held: list[tuple[int, int]] = []
    able: list[bool] = []
    last = 0
    for start, end in _marked(text):
        low = max(last, start - 80)
        before = [(m.start() + low, m.end() + low) for m in _TOKEN.finditer(text[low:start])]
        before = [t for t in before[-around:] if t[0] == 0 or text[t[0] - 1].isspace()]
        next_start = before[0][0] if before else start
        if held and text[held[-1][1] : next_start].strip():
            yield held, able
            held, able = [], []
        for token in before:
            held.append(token)
            able.append(text[token[0] : token[1]].strip(_EDGE).lower() in _WORDS_BEFORE)
        for m in _TOKEN.finditer(text, start, end):
            held.append(m.span())
            able.append(True)
        last = end
    if held:
        yield held, able


def trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """The span without quotes and punctuation at its ends."""
    inner = text[start:end]
    start += len(inner) - len(inner.lstrip(_EDGE))
    return start, max(start, start + len(inner.strip(_EDGE)))


@cache
def _feature_names() -> dict[str, int]:
    names = ["bias", "tokens2", "tokens3", "tokens4+", "at", "at_dot", "written_at", "plus", "brackets", "dots3", "octets",
             "luhn", "equals", "equals_long", "hex", "letters_digits", "only_separators", "letters", "dash",
             *[f"digits{n}" for n in range(8)], *[f"before{n}" for n in range(7)], "inner_trigger_missing"]
    return {name: i for i, name in enumerate(names)}


def span_features(text: str, tokens: list[tuple[int, int]], i: int, j: int) -> list[int]:
    """Numbers of the features that hold for the segment of tokens ``i..j`` (``j`` exclusive)."""
    names = _feature_names()
    start, end = trimmed(text, tokens[i][0], tokens[j - 1][1])
    span = text[start:end]
    digits = digits_of(span)
    on = ["bias", f"digits{min(7, (len(digits) + 2) // 3)}"]
    if j - i > 1:
        on.append(f"tokens{j - i}" if j - i < 4 else "tokens4+")
    before = text[tokens[i - 1][0] : tokens[i - 1][1]].strip(_EDGE + "=").lower() if i else ""
    on.append(f"before{_WORDS_BEFORE.get(before, 6)}")
    letters = sum(c.isalpha() for c in span)
    value = re.split(r"[=:]\s*", span)[-1].strip(_EDGE)
    tests = {
        "at": "@" in span, "at_dot": bool(_EMAIL.fullmatch(span)),
        "written_at": bool(_DISGUISED.fullmatch(span)), "plus": span.startswith("+"),
        "brackets": "(" in span, "dots3": span.count(".") == 3, "octets": bool(_IP.fullmatch(span)),
        "luhn": 12 <= len(digits) <= 19 and luhn(digits), "equals": "=" in span, "equals_long": "=" in span and len(value) >= 8,
        "hex": len(value) >= 12 and bool(re.fullmatch(r"[0-9a-fA-F]+", value)),
        "letters_digits": len(value) >= 8 and value.isalnum() and not value.isalpha() and not value.isdigit(),
        "only_separators": not letters and bool(digits), "letters": letters > 0, "dash": "-" in span,
        "inner_trigger_missing": any(not _SIGN.search(text, a, b) for a, b in tokens[i:j]),
    }
    return [names[n] for n in on + [n for n, holds in tests.items() if holds]]


def _scores(text: str, tokens: list[tuple[int, int]], able: list[bool], weights: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, list[int]]]:
    """``i, j``, the score per type, and the features of every segment that may be an entity, in order of ``i``."""
    for i in range(len(tokens)):
        for j in range(i + 1, min(len(tokens), i + LONGEST) + 1) if able[i] else ():
            if able[j - 1]:
                on = span_features(text, tokens, i, j)
                yield i, j, weights[:, on].sum(axis=1), on


def decode(text: str, weights: np.ndarray) -> list[Span]:
    """The best segmentation's entities over the whole text."""
    found = []
    for tokens, able in windows(text):
        # best[j] is the highest score of the tokens before j, and back[j] the segment that ends there.
        best, back = [0.0] + [-np.inf] * len(tokens), [None] * (len(tokens) + 1)
        done = 0

        def skip_to(i: int) -> None:
            for k in range(done, i):
                if best[k] >= best[k + 1]:
                    best[k + 1], back[k + 1] = best[k], None

        for i, j, score, _ in _scores(text, tokens, able, weights):
            skip_to(i)
            done = i
            kind = int(score.argmax())
            if (total := best[i] + float(score[kind])) > best[j]:
                best[j], back[j] = total, (i, kind)
        skip_to(len(tokens))
        j = len(tokens)
        while j:
            if back[j] is None:
                j -= 1
                continue
            i, kind = back[j]
            start, end = trimmed(text, tokens[i][0], tokens[j - 1][1])
            if end > start:
                found.append((TYPES[kind], start, end))
            j = i
    return in_order(found)


def train(texts: list[tuple[str, list[Span]]], *, passes: int = 12, rate: float = 0.3, decay: float = 1e-3) -> np.ndarray:
    """Weights by type and feature that make the given spans likely (exact gradient, AdaGrad).

    Tokens outside entities score 0, so no feature is needed for them.
    """
    weights = np.zeros((len(TYPES), len(_feature_names())))
    seen = np.full_like(weights, 1e-6)
    for _ in range(passes):
        for text, gold in texts:
            wanted = {(s, e): TYPES.index(k) for k, s, e in gold}
            for tokens, able in windows(text):
                scores = {(i, j): (score, on) for i, j, score, on in _scores(text, tokens, able, weights)}
                n = len(tokens)
                ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
                ahead[0] = behind[n] = 0
                sums = {at: np.logaddexp.reduce(s) for at, (s, _) in scores.items()}
                for j in range(1, n + 1):
                    ahead[j] = np.logaddexp.reduce([ahead[j - 1], *[ahead[i] + sums[i, j] for i in range(max(0, j - LONGEST), j) if (i, j) in sums]])
                for i in range(n - 1, -1, -1):
                    behind[i] = np.logaddexp.reduce([behind[i + 1], *[sums[i, j] + behind[j] for j in range(i + 1, min(n, i + LONGEST) + 1) if (i, j) in sums]])
                slope = decay * weights / max(1, len(texts))
                for (i, j), (score, on) in scores.items():
                    share = np.exp(ahead[i] + score + behind[j] - ahead[n])
                    if (kind := wanted.get(trimmed(text, tokens[i][0], tokens[j - 1][1]))) is not None:
                        share[kind] -= 1
                    slope[:, on] += share[:, None]
                seen += slope**2
                weights -= rate * slope / np.sqrt(seen)
    return weights


#: Numbers that are no personal data, made up for training, as a corpus sample may have none.
PLAIN_NUMBERS = [
    "version 2.0 and 300 items in 2024", "it costs 45.99 on page 12", "see section 3.1.2 of the report",
    "at 10:45 the 3 trains left for 17 towns", "x = 5 and y = 12 hold for n=100", "about 1,250,000 people in 1998-2004",
    "released in 12.5.2021 with 64 GB", "license version 3 or 2.0", "lines 100 200 300 400 of 5000", "@ 5 each, 20% off",
    "look (at) this and that", "we met at noon dot dot dot", "it stops [at] every station", "she was at home dot on time",
]
#: Personal data made up for training, so that the model knows the common forms where a sample has few.
EXAMPLES = [
    "write to ann@example.org today", "mail: jo.doe@mail.example.com", "contact kim_lee@example.net for more", "lee@example.com",
    "or ask max@site.example about it", "eva@example.org and tom@example.org know", "reach sam@example.net or the office",
    "call +49 30 1234567 now", "phone: +1 555 123 4567", "tel +44 20 79460000 or later", "password: correct-horse-7", "token = a8Zk20fLqP31xY",
]


#: Credentials: a name, a sign and a value of eight characters or more.
_SECRET = re.compile(r"""(?i)\b(?:password|passwd|pwd|token|secret|api_?key)\s*[=:]\s*["']?[^\s"']{8,}""")


def silver_spans(text: str) -> list[Span]:
    """Training labels: the patterns' spans, and credentials with their name."""
    spans = [s for s in pattern_spans(text) if (text[s[1] - 1 : s[1]] + text[s[2] : s[2] + 1]).strip(_EDGE + "=").isspace()
             or not (text[s[1] - 1 : s[1]] + text[s[2] : s[2] + 1]).strip(_EDGE + "=")]
    secrets = [("secret", *trimmed(text, *m.span())) for m in _SECRET.finditer(text)]
    return [s for s in spans if not any(a < s[2] and s[1] < b for _, a, b in secrets)] + secrets


def variants(text: str, spans: list[Span]) -> list[tuple[str, list[Span]]]:
    """The text, and copies in which addresses and phone numbers are written the way people disguise or shorten them."""
    out, done = [(text, spans)], []
    for kind, start, end in [*spans, *[s for s in spans if s[0] == "email" and text.count(".", s[1], s[2]) == 1]]:
        span = text[start:end]
        # An address with a single dot is disguised in two ways.
        spelled = any(kind == k and start == s for k, s in done)
        done.append((kind, start))
        changed = {"email": span.replace("@", " at ").replace(".", " dot ") if spelled else span.replace("@", " (at) "), "phone": re.sub(r"^\+[0-9]+[ -]?", "", span),
                   "card": " ".join(span[i : i + 4] for i in range(0, len(span), 4)) if span.isdigit() else span}.get(kind, span)
        if changed != span:
            left = text[max(0, start - 60) : start].split(" ", 1)[-1]
            near = left + changed + text[end : end + 60].rsplit(" ", 1)[0]
            own = (kind, len(left), len(left) + len(changed))
            others = [s for s in silver_spans(near) if s[2] <= own[1] or s[1] >= own[2]]
            out.append((near, [*others, own]))
    return out


def train_on(docs: DataFrame, *, text_col: str = "text", max_lines: int = 400) -> np.ndarray:
    """Weights trained on at most ``max_lines`` lines that hold a digit, an at or an equals sign.

    The lines are chosen by their hash and cut to the 400 characters around
    their first trigger; this bounds only what the model learns from.
    """
    line = F.explode(F.split(text_col, "\n")).alias("line")
    near = F.regexp_extract("line", r"(?:\S+\s+){0,8}\S*[0-9@=].{0,200}", 0).alias("line")
    lines = docs.where(F.col(text_col).rlike("[0-9@=]")).select(line).where(F.col("line").rlike("[0-9@=]")).select(near)
    rows = lines.where("length(line) between 5 and 400").distinct().orderBy(F.xxhash64("line"), "line").limit(max_lines).collect()
    lines = [r.line for r in rows] + EXAMPLES * 5
    return train([v for line in lines for v in variants(line, silver_spans(line))] + [(line, []) for line in PLAIN_NUMBERS] * 5)


def personal_data(docs: DataFrame, weights: np.ndarray, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, spans`` of every row; a span is ``kind, start, end, fixed`` in code points, end exclusive.

    ``fixed`` spans come from patterns; the others are entities the model found
    where no pattern's span is. Null and empty texts have none. Rows stand on
    their own, so repeated rows give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("fixed", pa.bool_())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text in batch.column(1).to_pylist():
                fixed = pattern_spans(text) if text else []
                more = decode(text, shared.value) if text else []
                taken = sorted((s, e) for _, s, e in fixed)
                spans = [(*s, True) for s in fixed] + [(*s, False) for s in more if not _overlaps(taken, s[1], s[2])]
                rows.append([dict(zip(("kind", "start", "end", "fixed"), s, strict=True))
                             for s in sorted(spans, key=lambda s: (s[1], TYPES.index(s[0]), s[2]))])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(kind))], ["id", "spans"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        find, "id long, spans array<struct<kind: string, start: long, end: long, fixed: boolean>>")


def _overlaps(taken: list[tuple[int, int]], start: int, end: int) -> bool:
    from bisect import bisect_left

    at = bisect_left(taken, (end,))
    return any(e > start for _, e in taken[max(0, at - len(KINDS)) : at])
