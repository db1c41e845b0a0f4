"""Plate intake, lookup classification and queue transitions.

Each query is checked against a straightforward Python version of its rules
run over the same rows, plus the laws the queue must keep.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta

import duckdb
import pytest

from malltide.plans import plate_jobs as pj
from malltide.plans import plates as pl

OLD = re.compile(r"[A-Z]{3}[0-9]{4}")
NEW = re.compile(r"[A-Z]{3}[0-9][A-Z][0-9]{2}")


def rows(folder, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW plate_reads AS SELECT * FROM '{folder}/plate_reads.parquet'")
    con.execute(f"CREATE VIEW plate_queue AS SELECT * FROM '{folder}/plate_queue.parquet'")
    con.execute(f"CREATE VIEW api_responses AS SELECT * FROM '{folder}/api_responses.parquet'")
    return con.execute(sql).fetchall()


def py_valid(p):
    if p is None:
        return None
    c = p.replace("-", "").replace(" ", "").upper()
    return c if OLD.fullmatch(c) or NEW.fullmatch(c) else None


def py_queue_key(p):
    if p is None:
        return None
    return p.replace("-", "").strip(" ").upper()


def py_year(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, str):
        y = int(v) if re.fullmatch(r"[0-9]+", v) else None
    elif isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return None
        y = int(v)
    else:
        return None
    return y if y is not None and 1900 <= y <= 2100 else None


def py_outcomes(api_rows):
    """Contract rules for plate lookups, written as a plain loop."""
    seen, by_key = set(), {}
    for r in api_rows:
        rid, service, endpoint, key, attempt, off, status, body, params, at = r
        if service != "plates":
            continue
        ident = (service, endpoint, key, attempt, off, status, body, params, at)
        if ident in seen:
            continue
        seen.add(ident)
        by_key.setdefault(key, []).append((attempt, at, rid, endpoint, status, body))
    out = {}
    for key, rs in by_key.items():
        rs.sort(key=lambda x: (x[0], x[1], x[2]))
        if py_valid(key) is None:
            out[key] = ("I", "INVALID_PLATE_FORMAT", None)
            continue

        # Attempt order: attempt number, POST before GET, landing time, id.
        walk = sorted(rs, key=lambda x: (x[0], 0 if x[3] == "plate_post" else 1, x[1], x[2]))

        def first(endpoint):
            n429 = 0
            for a in walk:
                if a[3] not in ("plate_post", "plate_get"):
                    continue
                if a[4] == 429:
                    n429 += 1
                    continue
                if a[3] == endpoint:
                    return a if n429 < 5 else None
            return None

        def parse(body):
            try:
                d = json.loads(body)
                return d if isinstance(d, dict) else None
            except Exception:
                return None

        post = first("plate_post")
        if post is None:
            out[key] = ("E", None, None)
            continue
        st = post[4]
        if st in (400, 403, 404):
            out[key] = ("I", {400: "400_INVALID_DATA", 403: "403_FORBIDDEN", 404: "404_NOT_FOUND"}[st], None)
            continue
        if st is not None and st >= 500:
            out[key] = ("I", f"{st}_SERVER_ERROR", None)
            continue
        if st != 200:
            out[key] = ("E", None, None)
            continue
        d = parse(post[5]) or {}
        if not (d.get("status") is True and d.get("id") not in (None, "")):
            out[key] = ("I", "NO_ID_RETURNED", None)
            continue
        get = first("plate_get")
        if get is None:
            out[key] = ("E", None, None)
            continue
        st = get[4]
        if st is not None and st >= 500:
            out[key] = ("I", f"GET_{st}_SERVER_ERROR", None)
            continue
        if st != 200:
            out[key] = ("E", None, None)
            continue
        d = parse(get[5]) or {}
        data = d.get("data")
        if not (d.get("status") is True and isinstance(data, dict) and data):
            out[key] = ("I", "EMPTY_DATA", None)
        elif data.get("encontrado") is not True:
            out[key] = ("I", "NOT_FOUND_IN_DATABASE", None)
        else:
            out[key] = ("S", None, (data, get[1]))
    return out


@pytest.fixture(scope="module")
def api_rows(sf001):
    return rows(sf001, "SELECT request_id, service, endpoint, request_key, attempt, page_offset, "
                       "http_status, body, request_params, requested_at FROM api_responses")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_validate_plate_reads(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = sorted(tuple(r) for r in pl.validate_plate_reads_at(spark, root).collect())
    want = []
    for rid, p in rows(root, "SELECT id_leitura, placa FROM plate_reads"):
        c = None if p is None else p.replace("-", "").replace(" ", "").upper()
        v = py_valid(p)
        want.append((rid, c, v, None if v is None else v[:3] + "-" + v[3:]))
    assert got == sorted(want)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_plate_intake_rows(spark, request, folder):
    root = request.getfixturevalue(folder)
    queued = {r[0] for r in rows(root, "SELECT ds_placa FROM plate_queue")}
    cand = set()
    for (p,) in rows(root, "SELECT placa FROM plate_reads"):
        k = py_queue_key(p)
        if k is not None and 7 <= len(k) <= 10:
            cand.add(k)
    got = pl.plate_intake_rows_at(spark, root).collect()
    assert sorted(r.ds_placa for r in got) == sorted(cand - queued)
    assert all(r.ds_status == "N" and r.nr_tentativas == 0 and r.dt_coleta is None
               and r.dt_insercao == pl.DEFAULT_INTAKE_AT for r in got)


def test_plate_intake_job_is_idempotent(spark, sf001, scratch_dir):
    from malltide.sinks.tablestore import TableStore
    from malltide.sources.tables import Tables

    t = Tables(spark, sf001)
    store = TableStore(spark, scratch_dir)
    pj.seed_queue(store, t.plate_queue)
    sources = pj.sources_of(t.plate_reads)

    def broken():
        raise RuntimeError("source down")

    first = pj.run_plate_intake(spark, store, {**sources, "broken": broken})
    n_first = first.inserted.count()
    assert first.failed_sources == ["broken"]
    assert n_first == pl.plate_intake_rows_at(spark, sf001).count()
    second = pj.run_plate_intake(spark, store, sources)
    assert second.inserted.count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_plate_source_summary(spark, request, folder):
    root = request.getfixturevalue(folder)
    queued = {r[0] for r in rows(root, "SELECT ds_placa FROM plate_queue")}
    stats = {}
    for src, p in rows(root, "SELECT ds_origem, placa FROM plate_reads"):
        for s in (src, None):
            st = stats.setdefault(s, [0, 0, set()])
            st[0] += 1
            k = py_queue_key(p)
            if k is not None and 7 <= len(k) <= 10:
                st[1] += 1
                st[2].add(k)
    got = {r.ds_origem: r for r in pl.plate_source_summary_at(spark, root).collect()}
    assert set(got) == set(stats)
    for s, (n, kept, plates) in stats.items():
        r = got[s]
        new = plates - queued
        assert (r.n_reads, r.n_kept, r.n_plates, r.n_new) == (n, kept, len(plates), len(new))
        assert r.pct_new == pytest.approx(100 * len(new) / len(plates)) if plates else r.pct_new is None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_distinct_plates_within_bound(spark, request, folder):
    root = request.getfixturevalue(folder)
    exact = {}
    for mall, ts, p in rows(root, "SELECT id_shopping, dt_leitura, placa FROM plate_reads"):
        v = py_valid(p)
        if mall is None or ts is None or v is None:
            continue
        e = exact.setdefault((mall, ts.date()), [0, set()])
        e[0] += 1
        e[1].add(v)
    got = {(r.id_shopping, r.dia): r for r in pl.approx_distinct_plates_at(spark, root).collect()}
    assert set(got) == set(exact)
    for k, (n, plates) in exact.items():
        assert got[k].n_reads == n
        assert abs(got[k].approx_plates - len(plates)) <= 0.05 * len(plates)


def test_plate_lookup_outcomes(spark, sf001, api_rows):
    want = py_outcomes(api_rows)
    got = {r.ds_placa: (r.ds_status, r.ds_motivo_erro)
           for r in pl.plate_lookup_outcomes_at(spark, sf001).collect()}
    assert got == {k: v[:2] for k, v in want.items()}
    statuses = {v[0] for v in want.values()}
    assert statuses == {"S", "I", "E"}


def test_vehicle_detail_rows(spark, sf001, api_rows):
    want = {}
    for key, (status, _, found) in py_outcomes(api_rows).items():
        if status != "S":
            continue
        data, at = found
        cor = data.get("cor")
        cor = cor.upper() if isinstance(cor, str) and cor != "" else None
        want[key] = (data.get("marca"), data.get("modelo"), py_year(data.get("anoFabricacao")),
                     py_year(data.get("anoModelo")), cor, at)
    got = {r.ds_placa: tuple(r)[1:] for r in pl.vehicle_detail_rows_at(spark, sf001).collect()}
    assert got == want


def test_enrichment_outcome_counts(spark, sf001, api_rows):
    want = {}
    for status, reason, _ in py_outcomes(api_rows).values():
        want[(status, reason)] = want.get((status, reason), 0) + 1
    got = {(r.ds_status, r.ds_motivo_erro): r.n_plates
           for r in pl.enrichment_outcome_counts_at(spark, sf001).collect()}
    assert got == want


def _queue(folder):
    return rows(folder, "SELECT ds_placa, ds_status, ds_motivo_erro, nr_tentativas, dt_coleta, "
                        "dt_insercao FROM plate_queue")


def py_priority(queue, n):
    rank = {"P": 0, "E": 1, "N": 2}
    elig = [q for q in queue if q[1] in rank]
    elig.sort(key=lambda q: (rank[q[1]], q[5] is None,
                             -(q[5] - datetime(1970, 1, 1)).total_seconds() if q[5] else 0, q[0]))
    return elig[:n]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_priority_batch_and_claim(spark, request, folder):
    root = request.getfixturevalue(folder)
    queue = _queue(root)
    want = py_priority(queue, 10)
    got = [tuple(r) for r in pl.priority_batch_at(spark, root).collect()]
    assert sorted(got) == sorted(want)
    batch = {q[0] for q in want}
    claimed = {r.ds_placa: tuple(r) for r in pl.claim_batch_at(spark, root).collect()}
    assert len(claimed) == len(queue)
    for q in queue:
        if q[0] in batch:
            assert claimed[q[0]] == (q[0], "P", q[2], q[3] + 1, pl.DEFAULT_LOOKUP_AT, q[5])
        else:
            assert claimed[q[0]] == q


def test_settle_and_enrichment(spark, sf001, api_rows):
    queue = _queue(sf001)
    out = py_outcomes(api_rows)
    settled = {r.ds_placa: tuple(r) for r in pl.settle_batch_at(spark, sf001).collect()}
    enriched = {r.ds_placa: tuple(r) for r in pl.plate_enrichment_rows_at(spark, sf001).collect()}
    assert len(settled) == len(enriched) == len(queue)
    for q in queue:
        o = out.get(q[0])
        if q[1] == "P" and o:
            assert settled[q[0]] == (q[0], o[0], o[1] if o[0] == "I" else q[2], q[3], q[4], q[5])
        else:
            assert settled[q[0]] == q
        if q[1] in ("N", "E", "P") and o:
            assert enriched[q[0]] == (q[0], o[0], o[1] if o[0] == "I" else q[2], q[3] + 1,
                                      pl.DEFAULT_LOOKUP_AT, q[5])
        else:
            assert enriched[q[0]] == q


def test_enrichment_job_writes_details_once(spark, sf001, scratch_dir):
    from malltide.sinks.tablestore import TableStore
    from malltide.sources.tables import Tables

    t = Tables(spark, sf001)
    store = TableStore(spark, scratch_dir)
    pj.seed_queue(store, t.plate_queue)
    first = pj.run_plate_enrichment(spark, store, t.api_responses)
    n = store.read_appended(pj.DETAILS).count()
    store.replace(pj.QUEUE, t.plate_queue)
    pj.run_plate_enrichment(spark, store, t.api_responses)
    assert store.read_appended(pj.DETAILS).count() == n
    assert first.queue.count() == t.plate_queue.count()


def test_queue_rounds_laws(spark, sf001):
    queue = {q[0]: q for q in _queue(sf001)}
    k, n = 12, 10
    got = {r.ds_placa: tuple(r) for r in pl.plate_queue_rounds_at(spark, sf001, k=k, n=n).collect()}
    assert set(got) == set(queue)
    # Brute-force replay of the rounds.
    out = py_outcomes(rows(sf001, "SELECT request_id, service, endpoint, request_key, attempt, "
                                  "page_offset, http_status, body, request_params, requested_at "
                                  "FROM api_responses"))
    state = dict(queue)
    for r in range(1, k + 1):
        at = pl.DEFAULT_LOOKUP_AT + timedelta(minutes=3 * (r - 1))
        for q in py_priority(list(state.values()), n):
            state[q[0]] = (q[0], "P", q[2], q[3] + 1, at, q[5])
        for key, q in state.items():
            o = out.get(key)
            if q[1] == "P" and o:
                state[key] = (key, o[0], o[1] if o[0] == "I" else q[2], q[3], q[4], q[5])
    assert got == state
    for key, q in queue.items():
        if q[1] in ("S", "I"):
            assert got[key] == q


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_plate_queue_health_matches_sql(spark, request, folder):
    from tests.oracle import assert_same_rows, duckdb_over

    root = request.getfixturevalue(folder)
    assert_same_rows(pl.plate_queue_health_at(spark, root), duckdb_over(root),
                     pl.PLATE_QUEUE_HEALTH_SQL, tol=1e-6)
