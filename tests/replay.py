"""Brute-force, run-by-run simulations of the load rules in plain Python.

They apply one batch at a time exactly as the rules are stated, with no
closed form, so the distributed jobs can be checked against them on small
inputs.
"""

from __future__ import annotations

import math
from collections import defaultdict

# Unicode White_Space characters, spelled out so the simulation does not
# depend on the library's constant.
WS = set(
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim(s):
    if s is None:
        return None
    i, j = 0, len(s)
    while i < j and s[i] in WS:
        i += 1
    while j > i and s[j - 1] in WS:
        j -= 1
    return s[i:j]


def isnull(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def norm(v):
    return None if isnull(v) else v


def by_batch(rows, batch_col="ExtractedAt"):
    groups = defaultdict(list)
    for r in rows:
        groups[r[batch_col]].append(r)
    return [(t, groups[t]) for t in sorted(groups)]


def strict_high_water_load(rows, required, date_col, key_cols, stage):
    """Sequential strict high-water load with merge on ``key_cols``."""
    table = []
    keys = set()
    for t, batch in by_batch(rows):
        hw = max((r[date_col] for r in table), default=None) if table else None
        staged = []
        for r in batch:
            if any(isnull(r[c]) for c in required):
                continue
            s = stage(r, t)
            if hw is not None and not (s[date_col] > hw):
                continue
            staged.append(s)
        for s in staged:
            k = tuple(s[c] for c in key_cols)
            if k in keys:
                raise AssertionError("a kept row matched a held row")
        for s in staged:
            table.append(s)
            keys.add(tuple(s[c] for c in key_cols))
    return table


def new_keys_load(rows, key_raw, stage):
    table = []
    seen = set()
    for t, batch in by_batch(rows):
        admitted = [r for r in batch if not isnull(r[key_raw]) and r[key_raw] not in seen]
        for r in admitted:
            table.append(stage(r, t))
        seen.update(r[key_raw] for r in admitted)
    return table


def scd2(rows, key, value_cols, check_cols, stage):
    """Sequential type-2 history with the check strategy."""
    open_v = {}
    closed = []
    for t, batch in by_batch(rows):
        staged = defaultdict(set)
        for r in batch:
            s = stage(r, t)
            if isnull(s[key]):
                continue
            staged[s[key]].add(tuple(norm(s[c]) for c in value_cols))
        present = {}
        conflicted = set()
        for k, vals in staged.items():
            if len(vals) > 1:
                conflicted.add(k)
            else:
                present[k] = dict(zip(value_cols, next(iter(vals))))
        for k in list(open_v):
            if k in conflicted:
                continue
            if k not in present:
                v = open_v.pop(k)
                closed.append({**v, "valid_to": t})
        for k, vals in present.items():
            if k in open_v:
                cur = open_v[k]
                if all(cur[c] == vals[c] for c in check_cols):
                    continue
                closed.append({**cur, "valid_to": t})
            open_v[k] = {key: k, **vals, "valid_from": t, "valid_to": None}
    return closed + list(open_v.values())
