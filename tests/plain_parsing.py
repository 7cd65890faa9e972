"""Row-at-a-time implementations of the feed's parsing rules.

Written in plain Python, independently of the Spark code, so that tests can
check the distributed implementation record by record.
"""

from __future__ import annotations

import datetime as dt
import math
import re

INT_RE = re.compile(r"\s*([+-]?[0-9]+)\s*")
DEC_RE = re.compile(r"\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*")
CHECK_IN_RE = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{3}))?"
    r"(Z|([+-])([0-9]{2}):([0-9]{2}))")
INGEST_RE = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,6}))?")


def fields(line: str) -> list[str]:
    return line.split(",")


def get(parts: list[str], i: int):
    return parts[i] if i < len(parts) else None


def to_int(text, bits: int):
    if text is None:
        return None
    m = INT_RE.fullmatch(text)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def to_double(text):
    if text is None:
        return None
    m = DEC_RE.fullmatch(text)
    if not m:
        return None
    v = float(m.group(1))
    return v if math.isfinite(v) else None


def check_in_time(text):
    if text is None:
        return None
    m = CHECK_IN_RE.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    frac = int(m.group(7) or 0)
    try:
        local = dt.datetime(y, mo, d, h, mi, s, frac * 1000)
    except ValueError:
        return None
    if h > 23:
        return None
    if m.group(8) == "Z":
        offset = dt.timedelta(0)
    else:
        oh, om = int(m.group(10)), int(m.group(11))
        if om > 59 or oh > 18 or (oh == 18 and om > 0):
            return None
        offset = dt.timedelta(hours=oh, minutes=om) * (1 if m.group(9) == "+" else -1)
    return local - offset


def ingest_time(text):
    if text is None:
        return None
    m = INGEST_RE.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    frac = m.group(7) or ""
    try:
        return dt.datetime(y, mo, d, h, mi, s, int(frac.ljust(6, "0")) if frac else 0)
    except ValueError:
        return None


def strict_reason(parts: list[str], check_time: bool = False):
    if len(parts) < 6:
        return "too_few_fields"
    if to_int(parts[0], 64) is None:
        return "bad_user"
    if check_time and check_in_time(parts[1]) is None:
        return "bad_check_in_time"
    if to_double(parts[2]) is None:
        return "bad_latitude"
    if to_double(parts[3]) is None:
        return "bad_longitude"
    if to_int(parts[5], 32) is None:
        return "bad_time_spent"
    return None


def csv_fields(line: str) -> list[str]:
    """Split at commas outside double quotes; unwrap fully quoted fields."""
    out, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    out.append("".join(cur))
    return [f[1:-1] if len(f) >= 2 and f[0] == '"' and f[-1] == '"' else f for f in out]


def strip_cr(line: str) -> str:
    return line[:-1] if line.endswith("\r") else line
