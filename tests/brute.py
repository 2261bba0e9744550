"""Plain-Python versions of the event rules, used to check the Spark operators on
small inputs row by row."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

TS_RE = re.compile(
    r"([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?"
)
NUM_RE = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


class _Raw(str):
    pass


def _reject(name):
    raise ValueError(name)


def _field(obj, key):
    if key not in obj or obj[key] is None:
        return None
    v = obj[key]
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, _Raw):
        return str(v)
    if isinstance(v, str):
        return v
    return json.dumps(v)


def parse_time(s):
    if not isinstance(s, str):
        return None
    m = TS_RE.fullmatch(s)
    if not m:
        return None
    date, clock, frac, zone = m.groups()
    try:
        base = dt.datetime.fromisoformat(date + "T" + clock)
        micros = int((frac or ".")[1:].ljust(6, "0")) if frac else 0
        base = base.replace(microsecond=micros)
        if zone in (None, "Z"):
            return base.replace(tzinfo=dt.timezone.utc)
        sign = 1 if zone[0] == "+" else -1
        hh, mm = int(zone[1:3]), int(zone[4:6])
        return base.replace(tzinfo=dt.timezone(sign * dt.timedelta(hours=hh, minutes=mm)))
    except ValueError:
        return None


def decode(payload: bytes | None):
    """The four event fields of one message payload."""
    none = (None, None, None, None)
    if payload is None:
        return none
    try:
        text = payload.decode("utf-8")
        obj = json.loads(text, parse_float=_Raw, parse_int=_Raw, parse_constant=_reject)
    except (UnicodeDecodeError, ValueError):
        return none
    if not isinstance(obj, dict):
        return none
    ts_raw = obj.get("timestamp")
    ts = parse_time(ts_raw) if isinstance(ts_raw, str) and not isinstance(ts_raw, _Raw) else None
    return (_field(obj, "event_id"), _field(obj, "event_type"), ts, _field(obj, "value"))


def to_double(text):
    core = text.strip(WS)
    low = core.lower()
    if low in ("nan", "+nan", "-nan"):
        return math.nan
    if low in ("infinity", "+infinity"):
        return math.inf
    if low == "-infinity":
        return -math.inf
    if NUM_RE.fullmatch(core):
        return float(core)
    return None


def cleanse(rows):
    out = []
    for eid, etype, ts, val in rows:
        if eid is None or ts is None or val is None or etype not in ("click", "purchase", "view"):
            continue
        out.append((eid, etype, ts, to_double(val)))
    return out


def _value_key(v):
    if v is None:
        return (0, 0.0)
    if math.isnan(v):
        return (2, 0.0)
    return (1, v)


def latest(rows):
    best = {}
    for r in rows:
        key = (r[2], _value_key(r[3]), r[1])
        if r[0] not in best or key > best[r[0]][0]:
            best[r[0]] = (key, r)
    return {k: v[1] for k, v in best.items()}
