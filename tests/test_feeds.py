"""Camera, footfall and weather feeds against a plain-Python reading of the landed JSON."""

from __future__ import annotations

import json
import re
from datetime import datetime, timedelta

import duckdb
import pytest
from malltide.plans import weather as wx

COLS = ("service, endpoint, request_key, attempt, page_offset, http_status, body, "
        "request_params, requested_at")


def responses(folder, service):
    rows = duckdb.connect().execute(
        f"SELECT DISTINCT {COLS} FROM '{folder}/api_responses.parquet' WHERE service = '{service}'"
    ).fetchall()
    return [dict(zip([c.strip() for c in COLS.split(",")], r)) for r in rows]


def parse(body):
    try:
        return json.loads(body)
    except Exception:
        return None


def py_local(created):
    if not isinstance(created, str):
        return None
    text = created.replace("Z", "").split(".")[0]
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2}))?)?", text)
    if not m:
        return None
    try:
        ts = datetime(*[int(x) if x else 0 for x in m.groups()])
    except ValueError:
        return None
    return ts - timedelta(hours=3)


def py_total(item, name):
    v = item.get(name)
    t = v.get("total") if isinstance(v, dict) else None
    return t if isinstance(t, int) and not isinstance(t, bool) else 0


def py_footfall(folder):
    best = {}
    for r in responses(folder, "vision"):
        if r["endpoint"] != "counter" or r["http_status"] != 200:
            continue
        doc = parse(r["body"])
        if not isinstance(doc, dict) or not isinstance(doc.get("items"), list):
            continue
        for pos, it in enumerate(doc["items"]):
            if not isinstance(it, dict):
                continue
            ts = py_local(it.get("created_at"))
            if ts is None:
                continue
            key = (r["request_key"], ts)
            order = (r["requested_at"], r["page_offset"], pos)
            if key not in best or order > best[key][0]:
                best[key] = (order, py_total(it, "direction_in"), py_total(it, "direction_out"))
    return {k: v[1:] for k, v in best.items()}


def is_int(v):
    if isinstance(v, bool):
        return False
    if isinstance(v, int):
        return True
    if isinstance(v, float):
        return v == int(v)
    return isinstance(v, str) and re.fullmatch(r"[+-]?\d+", v) is not None


def is_num(v):
    if isinstance(v, bool):
        return False
    if isinstance(v, (int, float)):
        return True
    if isinstance(v, str):
        try:
            float(v)
            return re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", v) is not None
        except ValueError:
            return False
    return False


def py_reason(r):
    if r["http_status"] != 200:
        return "http"
    doc = parse(r["body"])
    if not isinstance(doc, dict) or doc.get("valid_key") is not True:
        return "invalid_key"
    res = doc.get("results")
    if not isinstance(res, dict):
        return "schema"
    if not (isinstance(res.get("city"), str) and is_num(res.get("temp")) and is_int(res.get("humidity"))
            and isinstance(res.get("forecast"), list)):
        return "schema"
    for e in res["forecast"]:
        if not isinstance(e, dict):
            return "schema"
        if not all(isinstance(e.get(f), str) for f in wx.ELEMENT_TEXT):
            return "schema"
        if not all(is_int(e.get(f)) for f in wx.ELEMENT_INT):
            return "schema"
        if not all(is_num(e.get(f)) for f in wx.ELEMENT_NUMBER):
            return "schema"
    return None


def py_date(s):
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", s or "")
    if not m:
        return None
    try:
        return datetime(int(m.group(3)), int(m.group(2)), int(m.group(1))).date()
    except ValueError:
        return None


def py_row(r, doc, e):
    res = doc["results"]
    coord = lambda a, b: None if res.get(a, res.get(b)) is None else str(res.get(a, res.get(b)))
    return (int(r["request_key"]), coord("latitude", "lat"), coord("longitude", "lon"),
            float(res["temp"]), int(float(res["humidity"])), py_date(e["full_date"]), e["date"],
            e["full_date"], e["weekday"], int(float(e["max"])), int(float(e["min"])),
            int(float(e["humidity"])), int(float(e["cloudiness"])), float(e["rain"]),
            int(float(e["rain_probability"])), e["wind_speedy"], e["sunrise"], e["sunset"],
            e["moon_phase"], e["description"], e["condition"], r["requested_at"])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_weather(spark, request, folder):
    root = request.getfixturevalue(folder)
    rows = responses(root, "weather")
    rejects = {(r["request_key"], r["requested_at"]): py_reason(r) for r in rows if py_reason(r)}
    got = {(r.request_key, r.requested_at): r.reason for r in wx.weather_rejects_at(spark, root).collect()}
    assert got == rejects
    valid = [r for r in rows if py_reason(r) is None]
    history = []
    for r in valid:
        doc = parse(r["body"])
        f = doc["results"]["forecast"]
        if f and py_date(f[0]["full_date"]):
            history.append(py_row(r, doc, f[0]))
    got_h = [tuple(x) for x in wx.weather_history_at(spark, root).collect()]
    assert sorted(got_h, key=repr) == sorted(history, key=repr)
    newest = {}
    for r in valid:
        if r["request_key"] not in newest or r["requested_at"] > newest[r["request_key"]]["requested_at"]:
            newest[r["request_key"]] = r
    forecast = []
    for r in newest.values():
        doc = parse(r["body"])
        forecast += [py_row(r, doc, e) for e in doc["results"]["forecast"] if py_date(e["full_date"])]
    got_f = [tuple(x) for x in wx.weather_load_at(spark, root).collect()]
    assert sorted(got_f, key=repr) == sorted(forecast, key=repr)
