"""A literal, row-by-row Python rendering of the sheet load rules.

It walks deliveries one at a time in arrival order, exactly as the rules are
worded, and serves as the independent answer the Spark jobs are tested
against on small tables.
"""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd

from ephyslake.specs import TableSpec


def _blank(v) -> bool:
    if v is None:
        return True
    if isinstance(v, float) and math.isnan(v):
        return True
    if isinstance(v, str) and v == "NaN":
        return True
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def type_cell(col, v):
    """(typed value or None, rule or None) for one cell."""
    if _blank(v):
        return None, ("required_blank" if col.required else None)
    if col.kind == "date":
        return pd.Timestamp(v).date(), None
    if col.kind == "boolean":
        return bool(v), None
    if col.kind == "text":
        s = str(v)
        n = col.max_length
        if n is None or len(s) <= n:
            return s, None
        if s[n:].strip(" ") == "":
            return s[:n], None
        return None, "too_long"
    x = float(v)
    if math.isinf(x):
        return None, "not_finite"
    d = Decimal(repr(x))
    if col.kind == "smallint":
        r = d.quantize(Decimal(1), rounding=ROUND_HALF_UP)
        if -32768 <= r <= 32767:
            return int(r), None
        return None, "out_of_range"
    try:
        r = d.quantize(Decimal(1).scaleb(-col.scale), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None, "out_of_range"
    if abs(r) >= Decimal(10) ** (col.precision - col.scale):
        return None, "out_of_range"
    return r, None


def key_of(row, spec: TableSpec):
    names = [c for c in row.index if c not in ("workbook", "sheet_row", "received_at")]
    d, n = row[names[0]], row[names[1]]
    kd = None if _blank(d) else pd.Timestamp(d).date()
    kn = None
    if not _blank(n) and not math.isinf(float(n)):
        kn = int(Decimal(repr(float(n))).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    return kd, kn


def load(raw: pd.DataFrame, spec: TableSpec):
    """Return (decisions dict delivery -> status, stored rows list of dicts)."""
    raw = raw.drop_duplicates(subset=["workbook", "received_at", "sheet_row"])
    names = [c for c in raw.columns if c not in ("workbook", "sheet_row", "received_at")]
    deliveries = {}
    for _, row in raw.iterrows():
        deliveries.setdefault((row["received_at"], row["workbook"]), []).append(row)
    stored_keys = set()
    decisions, stored = {}, []
    for dkey in sorted(deliveries):
        rows = deliveries[dkey]
        bad = False
        typed_rows, keys = [], []
        for row in rows:
            typed = {}
            for col, name in zip(spec.columns, names):
                value, rule = type_cell(col, row[name])
                typed[col.name] = value
                bad = bad or rule is not None
            typed_rows.append(typed)
            keys.append(key_of(row, spec))
        complete = [k for k in keys if k[0] is not None and k[1] is not None]
        repeated = len(complete) != len(set(complete))
        clash = any(k in stored_keys for k in complete)
        if bad or repeated or clash:
            decisions[dkey] = "rejected"
            continue
        decisions[dkey] = "accepted"
        stored_keys.update(complete)
        stored.extend(typed_rows)
    return decisions, stored


def upsert(raw: pd.DataFrame, spec: TableSpec) -> dict:
    """Latest valid row per neuron key, skipping rule breakers and keys repeated within a delivery."""
    raw = raw.drop_duplicates(subset=["workbook", "received_at", "sheet_row"])
    names = [c for c in raw.columns if c not in ("workbook", "sheet_row", "received_at")]
    per_delivery_keys: dict = {}
    rows = []
    for _, row in raw.iterrows():
        typed, bad = {}, False
        for col, name in zip(spec.columns, names):
            value, rule = type_cell(col, row[name])
            typed[col.name] = value
            bad = bad or rule is not None
        key = key_of(row, spec)
        dkey = (row["received_at"], row["workbook"])
        if key[0] is not None and key[1] is not None:
            per_delivery_keys[(dkey, key)] = per_delivery_keys.get((dkey, key), 0) + 1
        rows.append((dkey, key, bad, typed))
    best: dict = {}
    for dkey, key, bad, typed in rows:
        if bad or per_delivery_keys.get((dkey, key), 0) >= 2:
            continue
        k = (typed["date_of_recording"], typed["neuron_number"])
        if k not in best or dkey > best[k][0]:
            best[k] = (dkey, typed)
    return best
