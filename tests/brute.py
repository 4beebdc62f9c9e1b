"""Plain-Python versions of the jobs, for comparing on small tables."""

import datetime as dt
import json
import re

import pyarrow.parquet as pq

COUNT = re.compile(r"-?[0-9]+")


def table(sf_dir, name):
    return pq.read_table(f"{sf_dir}/{name}.parquet").to_pylist()


def utc_day(ts):
    return ts.astimezone(dt.timezone.utc).date()


class _Pairs(list):
    """The name/value pairs of one parsed JSON object, in document order."""


def strict_object(doc):
    """dict of key -> raw value, or None if not a strict JSON object (dup top-level key = invalid)."""
    if doc is None or doc == "":
        return None
    try:
        top = json.loads(doc, object_pairs_hook=_Pairs,
                         parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (ValueError, RecursionError):
        return None
    if not isinstance(top, _Pairs):
        return None
    keys = [k for k, _ in top]
    if len(keys) != len(set(keys)):
        return None
    return dict(top)


def count_of(value):
    """Count as int, or None; second item says whether the value is bad."""
    if value is None:
        return None, False
    if isinstance(value, bool):
        return None, True
    if isinstance(value, int):
        text = str(value)
    elif isinstance(value, str):
        text = value
    else:
        return None, True
    if not COUNT.fullmatch(text):
        return None, True
    n = int(text)
    if not -2**63 <= n < 2**63:
        return None, True
    return n, False


def exploded(snaps, metric="APP_DOWNLOADS"):
    out = []
    for r in snaps:
        if r["meta_name"] != metric:
            continue
        obj = strict_object(r["meta_value"])
        if obj is None:
            continue
        for k, v in obj.items():
            out.append((r["modified_at"], utc_day(r["modified_at"]), k, k.replace("_", " "), count_of(v)[0]))
    return out


def quarantine(snaps, metric="APP_DOWNLOADS"):
    out = []
    for r in snaps:
        if r["meta_name"] != metric:
            continue
        v = r["meta_value"]
        if v is None or v == "":
            continue
        obj = strict_object(v)
        if obj is None:
            out.append((r["modified_at"], v, "malformed"))
        elif any(count_of(x)[1] for x in obj.values()):
            out.append((r["modified_at"], v, "bad_count"))
    return out
