"""Brute-force version of the JSON loaders, one input at a time in plain Python."""

import json
import re
from decimal import Decimal

_WS = " \t\n\r\x0b\x0c"
_INT = re.compile(r"^\s*([+-]?[0-9]+)\s*$")
_NUM = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
_RANGES = {"int": (-2**31, 2**31 - 1), "bigint": (-2**63, 2**63 - 1)}


class _Bad(Exception):
    pass


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _decode_all(text):
    dec = json.JSONDecoder(parse_float=Decimal)
    values, pos = [], 0
    while True:
        while pos < len(text) and text[pos] in _WS:
            pos += 1
        if pos >= len(text):
            return values
        if values and text[pos] == ",":
            pos += 1
            continue
        value, pos = dec.raw_decode(text, pos)
        values.append(value)


def shape_reason(text, strict_keys=False):
    if text is None or text.strip(_WS) == "":
        return "blank", None
    hook = _no_duplicates if strict_keys else None
    dec = json.JSONDecoder(object_pairs_hook=hook, parse_float=Decimal)
    try:
        first, _ = dec.raw_decode(text, len(text) - len(text.lstrip(_WS)))
    except ValueError:
        return "invalid_json", None
    try:
        values = _decode_all(text)
    except ValueError:
        return "invalid_json", None
    if len(values) > 1:
        return "several_values", None
    if not isinstance(first, dict):
        return "invalid_json", None
    return None, first


def _integral(v, type_name, lenient):
    if v is None:
        return None
    if isinstance(v, bool):
        raise _Bad
    if isinstance(v, int):
        n = int(v)
    elif isinstance(v, Decimal) and not lenient and "E" not in str(v).upper() \
            and v == v.to_integral_value():
        n = int(v)
    elif isinstance(v, str) and lenient:
        if v.strip(" \t\n\x0b\x0c\r") == "":
            return None
        m = _INT.match(v)
        if not m:
            raise _Bad
        n = int(m.group(1))
    else:
        raise _Bad
    lo, hi = _RANGES[type_name]
    if not lo <= n <= hi:
        raise _Bad
    return n


def _double(v, lenient):
    if v is None:
        return None
    if isinstance(v, bool):
        raise _Bad
    if isinstance(v, (int, Decimal)):
        x = float(v)
    elif isinstance(v, str) and lenient:
        if v.strip(" \t\n\x0b\x0c\r") == "":
            return None
        if not _NUM.match(v):
            raise _Bad
        x = float(v.strip())
    else:
        raise _Bad
    if x != x or x in (float("inf"), float("-inf")):
        raise _Bad
    return x


def _string(v, lenient):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if not lenient:
        raise _Bad
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return str(v)


def convert(obj, key, type_name, lenient):
    v = obj.get(key)
    if type_name == "string":
        return _string(v, lenient)
    if type_name in ("int", "bigint"):
        return _integral(v, type_name, lenient)
    return _double(v, lenient)


def load_event_line(line, mapping):
    """(values dict or None, reason or None)."""
    reason, obj = shape_reason(line)
    if reason:
        return None, reason
    try:
        values = {col: convert(obj, key, t, True) for key, col, t in mapping}
    except _Bad:
        return None, "bad_value"
    if any(isinstance(values[col], str) and len(values[col].encode("utf-8")) > 256
           for _, col, t in mapping if t == "string"):
        return None, "too_long"
    return values, None


def cut_utf8(s, limit=256):
    if s is None:
        return None
    return s.encode("utf-8")[:limit].decode("utf-8", errors="ignore")


SONG_FIELDS = [("artist_id", "string"), ("artist_latitude", "double"), ("artist_location", "string"),
               ("artist_longitude", "double"), ("artist_name", "string"), ("duration", "double"),
               ("num_songs", "double"), ("song_id", "string"), ("title", "string"), ("year", "int")]


def load_song_body(body):
    reason, obj = shape_reason(body, strict_keys=True)
    if reason:
        return None, reason
    try:
        values = {k: convert(obj, k, t, False) for k, t in SONG_FIELDS}
    except _Bad:
        return None, "bad_value"
    return {k: cut_utf8(v) if t == "string" else v for (k, t), v in
            zip(SONG_FIELDS, values.values())}, None
