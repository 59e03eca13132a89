"""Plain-Python statements of the JSON rules, used to check the Spark decoders.

Slow and single-machine on purpose: they follow the rules' wording one
record at a time with the standard ``json`` module.
"""

from __future__ import annotations

import json
import math
import re

NUMBER = re.compile(r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
JAVA_SPACE = " \t\n\x0b\x0c\r"
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


_DECODER = json.JSONDecoder(object_pairs_hook=dict, parse_constant=_reject_constant)


def clean(text: str) -> str:
    return text.lstrip(JAVA_SPACE + "﻿").rstrip(JAVA_SPACE)


def first_value(text: str):
    """(ok, value) for the first complete JSON value at the start of cleaned text."""
    s = clean(text)
    if s == "":
        return False, None
    try:
        value, _ = _DECODER.raw_decode(s)
    except ValueError:
        return False, None
    return True, value


def _whole(v):
    if v is None:
        return 0
    if isinstance(v, bool) or isinstance(v, (dict, list)):
        return None
    if isinstance(v, int):
        out = v
    elif isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            return None
        out = int(v)
    elif isinstance(v, str) and NUMBER.fullmatch(v):
        out = int(float(v)) if re.search("[eE]", v) else int(re.match(r"-?[0-9]+", v).group(0))
    else:
        return None
    return out if LONG_MIN <= out <= LONG_MAX else None


def _real(v):
    if v is None:
        return 0.0
    if isinstance(v, bool) or isinstance(v, (dict, list)):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and NUMBER.fullmatch(v):
        return float(v)
    return None


def lenient(text):
    """(reason, (account_id, ts_ms, amount)) by the lenient transaction rule."""
    if text is None:
        return "null_value", None
    if clean(text) == "":
        return "blank", None
    ok, value = first_value(text)
    if not ok:
        return "not_json", None
    if not isinstance(value, dict):
        return "not_object", None
    acc, ts, amt = _whole(value.get("accountId")), _whole(value.get("timestamp")), _real(value.get("amount"))
    if acc is None or ts is None or amt is None:
        return "bad_field", None
    return None, (acc, ts, amt)


def record_id(text):
    ok, value = first_value(text or "")
    if not ok or not isinstance(value, dict) or value.get("id") is None:
        return None
    return _whole(value["id"])


def kind(v) -> str:
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    return "integer" if isinstance(v, int) else "number"
