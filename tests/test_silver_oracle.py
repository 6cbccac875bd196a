"""Every silver column against a plain-Python reading of the same pages."""

from __future__ import annotations

import json
import math
import os
import re
from datetime import datetime, timedelta

import pandas as pd
import pytest

from civic_analytics.plans.layers import housing_silver, requests_silver
from civic_analytics.plans.silver import HOUSING_MODEL, REQUEST_MODEL

DECIMAL = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
ISO = re.compile(r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$")
US = re.compile(r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$")


def _pairs(pairs):
    if len({k for k, _ in pairs}) != len(pairs):
        raise ValueError("repeated key")
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(name)


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return repr(v)
    return json.dumps(v, separators=(",", ":"))


def _double(t):
    if t is None or not DECIMAL.match(t):
        return None
    return float(t.strip())


def _timestamp(t):
    if t is None:
        return None
    if re.fullmatch(r"[0-9]+", t):
        n = int(t)
        return datetime(1970, 1, 1) + timedelta(milliseconds=n) if n <= 253402300799999 else None
    m = ISO.match(t)
    if m:
        try:
            return datetime.fromisoformat(f"{m.group(1)} {m.group(2)}")
        except ValueError:
            return None
    m = US.match(t)
    if m:
        try:
            return datetime(int(m.group(3)), int(m.group(1)), int(m.group(2)))
        except ValueError:
            return None
    return None


def _typed(text, kind):
    if kind == "text":
        return text
    if kind == "status":
        return "Closed" if text is None else text
    if kind == "key":
        return None if text is None else text.strip(" ").upper()
    if kind == "double":
        return _double(text)
    return _timestamp(text)


def _expected(data_dir, table, model):
    pages = pd.read_parquet(os.path.join(data_dir, f"{table}.parquet")).drop_duplicates("page_id")
    rows = []
    for p in pages.itertuples():
        if not isinstance(p.url, str) or p.url == "" or pd.isna(p.status_code) or int(p.status_code) != 200:
            continue
        try:
            doc = json.loads(p.body, object_pairs_hook=_pairs, parse_constant=_reject_constant) if p.body else None
        except (ValueError, TypeError):
            continue
        if not isinstance(doc, dict) or "error" in doc or not isinstance(doc.get("features"), list):
            continue
        for feature in doc["features"]:
            if not isinstance(feature, dict) or "attributes" not in feature:
                continue
            attrs = feature["attributes"] if isinstance(feature["attributes"], dict) else {}
            row = []
            for _, aliases, kind in model:
                text = next((_text(attrs[a]) for a in aliases if attrs.get(a) is not None), None)
                row.append(_typed(text, kind))
            rows.append(tuple(row))
    return rows


def _norm(rows):
    out = []
    for r in rows:
        out.append(tuple(round(v, 9) if isinstance(v, float) and not math.isnan(v) else v for v in r))
    return sorted(out, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("table, model, build", [
    ("request_pages", REQUEST_MODEL, requests_silver),
    ("parcel_pages", HOUSING_MODEL, housing_silver),
])
def test_silver_matches_python(spark, data_root, scale, table, model, build):
    data_dir = os.path.join(data_root, scale)
    cols = [name for name, _, _ in model]
    got = [tuple(r) for r in build(spark, data_dir).select(*cols).collect()]
    expected = _expected(data_dir, table, model)
    assert len(got) == len(expected)
    g, e = _norm(got), _norm(expected)
    if g != e:
        diff = [(a, b) for a, b in zip(g, e) if a != b][:3]
        pytest.fail(f"first differences: {diff}")
