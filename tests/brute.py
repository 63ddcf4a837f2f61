"""Plain-Python versions of the parsing and ranking rules, for small inputs.

They follow the written rules line by line, with no Spark, so the Spark jobs
can be checked against them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from decimal import Decimal

import numpy as np

RANK_TEXT = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
WS = " \t\n\x0b\x0c\r"


def parse_colon(line):
    """(src, dst) or None for a malformed line."""
    if line is None or ":" not in line:
        return None
    src, dst = line.split(":", 1)
    if not src or not dst:
        return None
    return src, dst


def parse_url(line):
    if not line or line[0] in WS:
        return None
    tokens = re.split(f"[{re.escape(WS)}]+", line)
    tokens = [t for t in tokens if t]
    if len(tokens) < 2:
        return None
    return tokens[0], tokens[1]


def parse_state(lines):
    """(accepted {id: (rank, [neighbors])}, rejected [(line, reason)])."""
    valid, rejected = [], []
    for line in lines:
        if "\t" not in line:
            rejected.append((line, "no_tab"))
            continue
        ident, rest = line.split("\t", 1)
        if not ident:
            rejected.append((line, "empty_id"))
            continue
        if ":" not in rest:
            rejected.append((line, "no_colon"))
            continue
        rank_text, nbrs = rest.split(":", 1)
        if not RANK_TEXT.fullmatch(rank_text) or not np.isfinite(float(rank_text)):
            rejected.append((line, "bad_rank"))
            continue
        valid.append((ident, float(rank_text), [n for n in nbrs.split(",") if n], line))
    counts = defaultdict(int)
    for ident, *_ in valid:
        counts[ident] += 1
    accepted = {}
    for ident, rank, nbrs, line in valid:
        if counts[ident] > 1:
            rejected.append((line, "repeated_id"))
        else:
            accepted[ident] = (rank, nbrs)
    return accepted, rejected


def rank_steps(edges, steps, rule="retain", damping=0.85, start=None, float32=False):
    """Ranks after each step 0..steps: a list of {id: rank}."""
    if rule == "prune":
        edges = sorted(set(edges))
    deg = defaultdict(int)
    for s, _ in edges:
        deg[s] += 1
    sources = set(deg)
    nodes = sources | {d for _, d in edges}
    f = np.float32 if float32 else float
    base = f(1) - f(damping) if float32 else float(Decimal(1) - Decimal(repr(damping)))
    ranks = {s: f((start or {}).get(s, 1.0)) for s in sources}
    history = [dict(ranks)]
    for _ in range(steps):
        total = defaultdict(float)
        for s, d in edges:
            if s in ranks:
                c = ranks[s] / deg[s]
                total[d] += float(np.float32(c)) if float32 else c
        keep = nodes if rule == "retain" else set(total)
        if float32:
            ranks = {v: np.float32(np.float32(total.get(v, 0.0)) * np.float32(damping) + base) for v in keep}
        else:
            ranks = {v: base + damping * total.get(v, 0.0) for v in keep}
        history.append(dict(ranks))
    return history
