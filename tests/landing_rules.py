"""A plain-Python reading of the landing rules, line by line, to check the Spark jobs against."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

FIELDS = ("order_id", "customer_id", "order_date", "amount", "status", "created_at", "updated_at")
_TRIM = re.compile(r"^[ \t\n\x0b\f\r﻿]+|[ \t\n\x0b\f\r]+$")
_DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
_INSTANT = re.compile(r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(Z|[+-][0-9]{2}:[0-9]{2})?$")
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


class _Duplicate(ValueError):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Duplicate("duplicate key")
    return dict(pairs)


def _no_constant(name):
    raise ValueError(name)


def parse(payload: str):
    text = _TRIM.sub("", payload)
    try:
        return json.loads(text, object_pairs_hook=_pairs, parse_float=Decimal, parse_constant=_no_constant)
    except ValueError:
        return None


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool) and LONG_MIN <= v <= LONG_MAX


def _date(text):
    if not _DATE.match(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def _instant(text):
    m = _INSTANT.match(text)
    if not m:
        return None
    try:
        local = dt.datetime.fromisoformat(f"{m.group(1)}T{m.group(2)}")
    except ValueError:
        return None
    zone = m.group(3)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        hours, minutes = int(zone[1:3]), int(zone[4:6])
        local -= sign * dt.timedelta(hours=hours, minutes=minutes)
    return local


def _amount(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        value = Decimal(v)
    elif isinstance(v, Decimal):
        if "E" in str(v).upper():
            return None
        value = v
    else:
        return None
    exponent = value.normalize().as_tuple().exponent
    if exponent < -2 or abs(value) >= Decimal("100000000"):
        return None
    return value.quantize(Decimal("0.01"))


def _as_number(text):
    try:
        value = json.loads(text.strip(), parse_float=Decimal, parse_constant=_no_constant)
    except ValueError:
        return text
    return text if isinstance(value, (bool, str, list, dict, type(None))) else value


def repair(obj):
    """The expected fields of an object, with clear formatting faults undone."""
    fields = {}
    for name in FIELDS:
        alike = [k for k in obj if k.lower() == name]
        if name in obj or len(alike) == 1:
            fields[name] = obj[name] if name in obj else obj[alike[0]]
    for name in ("order_id", "customer_id", "amount"):
        if isinstance(fields.get(name), str):
            fields[name] = _as_number(fields[name])
    amount = fields.get("amount")
    if isinstance(amount, Decimal) and amount.normalize().as_tuple().exponent < -2:
        fields["amount"] = amount.quantize(Decimal("0.01"), ROUND_HALF_UP)
    if isinstance(fields.get("order_date"), str):
        fields["order_date"] = re.sub(r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$", r"\3-\2-\1", fields["order_date"])
    return fields


def classify(payload: str, repaired: bool = False):
    """(reason, fields): reason is None for a good line."""
    obj = parse(payload)
    if repaired and isinstance(obj, dict):
        obj = repair(obj)
    if not isinstance(obj, dict):
        return "not_json", None
    if obj.get("order_id") is None:
        return "missing_order_id", None
    present = {k: obj[k] for k in FIELDS if obj.get(k) is not None}
    for k in ("order_id", "customer_id"):
        if k in present and not _is_int(present[k]):
            return "bad_type", None
    for k in ("order_date", "status", "created_at", "updated_at"):
        if k in present and not isinstance(present[k], str):
            return "bad_type", None
    if "amount" in present and (isinstance(present["amount"], (bool, str, list, dict))):
        return "bad_type", None
    out = {k: None for k in FIELDS}
    out["order_id"] = present["order_id"]
    out["customer_id"] = present.get("customer_id")
    out["status"] = present.get("status")
    if "order_date" in present:
        out["order_date"] = _date(present["order_date"])
        if out["order_date"] is None:
            return "bad_format", None
    for k in ("created_at", "updated_at"):
        if k in present:
            out[k] = _instant(present[k])
            if out[k] is None:
                return "bad_format", None
    if "amount" in present:
        out["amount"] = _amount(present["amount"])
        if out["amount"] is None:
            return "bad_format", None
    return None, out


def json_type(v):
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
    return "number"


def first_deliveries(rows):
    """rows: (file_name, line_no, received_at, payload); earliest delivery per (file_name, line_no)."""
    best = {}
    for r in rows:
        key = (r[0], r[1])
        if key not in best or (r[2], r[3]) < (best[key][2], best[key][3]):
            best[key] = r
    return list(best.values())
