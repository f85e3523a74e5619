"""Plain-Python versions of the record rules, used to check the Spark jobs.

They follow the written rules literally, one message at a time, so they are
slow but easy to read.
"""

from __future__ import annotations

import datetime as dt
import json

MIN_MS = -62_135_596_800_000
MAX_MS = 253_402_300_799_999
JSON_WS = " \t\n\r"


class _Num(str):
    """A JSON number kept as its literal text."""


_DECODER = json.JSONDecoder(parse_int=_Num, parse_float=_Num, parse_constant=_Num)


def text_of(b: bytes | None) -> str | None:
    return None if b is None else b.decode("utf-8", errors="replace")


def parse(text: str | None):
    """(kind, value): kind is 'object', 'not_object', 'malformed' or 'empty'."""
    if text is None or text.strip(JSON_WS) == "":
        return "empty", None
    try:
        obj, end = _DECODER.raw_decode(text.lstrip(JSON_WS))
    except ValueError:
        return "malformed", None
    if not isinstance(obj, (dict, list)) and text.lstrip(JSON_WS)[end:].strip(JSON_WS):
        return "malformed", None
    return ("object", obj) if isinstance(obj, dict) else ("not_object", None)


def _is_int(v) -> bool:
    return isinstance(v, _Num) and all(c in "-0123456789" for c in v)


def decode(value: bytes | None):
    """The typed record (string, time, int, bool) or None when rejected."""
    kind, obj = parse(text_of(value))
    if kind != "object":
        return None
    s = obj.get("string")
    string = str(s) if isinstance(s, (str, _Num)) else None
    t = obj.get("time")
    time = None
    if _is_int(t) and MIN_MS <= int(t) <= MAX_MS:
        time = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=int(t))
    i = obj.get("int")
    integer = int(i) if _is_int(i) and -2**31 <= int(i) < 2**31 else None
    b = obj.get("bool")
    boolean = b if isinstance(b, bool) else None
    return string, time, integer, boolean


def day(ts) -> str | None:
    return None if ts is None else ts.astimezone(dt.timezone.utc).strftime("%Y%m%d")
