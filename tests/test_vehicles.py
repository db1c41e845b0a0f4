"""Vehicle consolidation, catalogue matching, pricing and fact: promises kept on whole tables, and small worked cases."""

from __future__ import annotations

import re

import duckdb
import pytest
from pyspark.sql import functions as F

from malltide.plans import vehicles as vh


def catalog_rows(folder):
    con = duckdb.connect()
    return con.execute(
        f"SELECT brand_code, brand_aliases, model_pos, model_code, model_label, year_pos, "
        f"year_code, year_label, fipe_code, price_text, fuel, reference_month "
        f"FROM '{folder}/vehicle_catalog.parquet'").fetchall()


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def queue(spark, folder):
    return vh.vehicle_consolidation_rows_at(spark, folder).collect()


def test_consolidation_rows(spark, folder, queue):
    sf001 = folder
    from malltide.plans.plates import vehicle_detail_rows_at

    want = set()
    for r in vehicle_detail_rows_at(spark, sf001).collect():
        if r.ds_marca is None or r.ds_modelo is None or not r.ds_marca.strip(" ") \
                or not r.ds_modelo.strip(" ") or r.nr_ano_fabricacao is None or r.nr_ano_modelo is None:
            continue
        want.add((r.ds_marca.strip(" ").upper(), r.ds_modelo.strip(" ").upper(),
                  r.nr_ano_fabricacao, r.nr_ano_modelo))
    got = [(r.ds_marca, r.ds_modelo, r.nr_ano_fabricacao, r.nr_ano_modelo) for r in queue]
    assert sorted(got) == sorted(want)
    assert all(r.ds_status == "N" and r.dt_insercao == vh.DEFAULT_CONSOLIDATION_AT for r in queue)


def test_catalogue_match_keeps_its_promises(spark, folder, queue):
    entries = {(r[0], r[3], r[6]): r for r in catalog_rows(folder) if r[5] is not None}
    makes = {alias for r in catalog_rows(folder) for alias in r[1]}
    matches = vh.catalogue_match_at(spark, folder).collect()
    keys = [(r.ds_marca, r.ds_modelo, r.nr_ano_modelo) for r in matches]
    assert sorted(keys) == sorted({(r.ds_marca, r.ds_modelo, r.nr_ano_modelo) for r in queue})
    for r in matches:
        if r.ds_status == "S":
            entry = entries[(r.cd_marca_fipe, r.cd_modelo_fipe, r.cd_ano_combustivel)]
            assert r.ds_marca in entry[1] and r.ds_modelo.split()[0] in r.ds_modelo_api.upper()
            assert str(r.nr_ano_modelo) in (r.cd_ano_combustivel or entry[7])
            assert r.fl_busca_alternativa == (r.ds_modelo_original is not None)
        else:
            assert r.cd_marca_fipe is None and r.cd_modelo_fipe is None and r.cd_ano_combustivel is None
        if r.ds_marca not in makes:
            assert r.ds_status == "I"


def test_pricing_and_fact(spark, folder, queue):
    from malltide.plans.plates import vehicle_detail_rows_at

    prices = vh.vehicle_pricing_rows_at(spark, folder).collect()
    keys = [(r[0], r[1], r[2]) for r in prices]
    matched = {(r.ds_marca, r.ds_modelo, r.nr_ano_modelo) for r in vh.catalogue_match_at(spark, folder).collect()
               if r.ds_status == "S"}
    assert len(keys) == len(set(keys)) and set(keys) <= matched
    rows = vh.vehicle_fact_rows_at(spark, folder).collect()
    details = [(d.ds_marca.strip(" ").upper(), d.ds_modelo.strip(" ").upper(), d.nr_ano_modelo)
               for d in vehicle_detail_rows_at(spark, folder).collect()
               if d.ds_marca is not None and d.ds_modelo is not None]
    assert len(rows) == sum(key in set(keys) for key in details)
    stats = vh.vehicle_fact_stats_at(spark, folder).collect()[0]
    assert stats.n_rows == len(rows)
    assert stats.n_plates == len({r.ds_placa for r in rows if r.ds_placa is not None})


def test_matcher_edge_cases(spark):
    # Made-up catalogue entries: three labels of one model family, in catalogue order.
    cat = spark.createDataFrame(
        [("9", ["MK"], 1, "m1", "CIVIC LX", 0, "2016-1", "2016 Gasolina", "c1", "R$ 1,00", "Gasolina",
          "maio de 2025"),
         ("9", ["MK"], 2, "m2", "CIVIC EX", 0, "2016-5", "2016 Flex", "c2", "R$ 2,00", "Flex",
          "maio de 2025"),
         ("9", ["MK"], 3, "m3", "CIVIC EXL", 0, "2017-5", "2017 Flex", "c3", "R$ 3,00", "Flex",
          "maio de 2025")],
        "brand_code string, brand_aliases array<string>, model_pos int, model_code string, "
        "model_label string, year_pos int, year_code string, year_label string, fipe_code string, "
        "price_text string, fuel string, reference_month string")
    v = spark.createDataFrame(
        [("MK", "CIVIC EX", 2017), ("MK", "CIVIC SI", 2016), ("MK", "FIT", 2016),
         ("XX", "CIVIC", 2016), ("MK", "CIVIC SI", 2030)],
        "ds_marca string, ds_modelo string, nr_ano_modelo int")
    got = {(r.ds_modelo, r.nr_ano_modelo, r.ds_marca): r for r in vh.catalogue_match(v, cat).collect()}
    ex = got[("CIVIC EX", 2017, "MK")]
    assert (ex.ds_status, ex.cd_modelo_fipe, ex.fl_busca_alternativa) == ("S", "m3", False)
    si = got[("CIVIC SI", 2016, "MK")]
    assert (si.ds_status, si.cd_modelo_fipe, si.fl_busca_alternativa, si.ds_modelo_original,
            si.ds_anos_disponiveis) == ("S", "m1", True, "CIVIC EXL", "2017 Flex")
    assert got[("FIT", 2016, "MK")].ds_status == "I"
    assert got[("CIVIC", 2016, "XX")].ds_status == "I"
    assert got[("CIVIC SI", 2030, "MK")].ds_status == "E"
    assert vh.vehicle_pricing(v, cat).where(F.col("ds_modelo") == "CIVIC SI") \
        .collect()[0].ds_modelo_original == "Civic Exl"


def test_vehicle_jobs_match_pure_functions(spark, sf001):
    from malltide.plans import vehicle_jobs as vj

    def bag(df):
        return sorted(map(tuple, df.collect()), key=repr)

    assert bag(vj.vehicle_consolidation_at(spark, sf001)) == bag(vh.vehicle_consolidation_rows_at(spark, sf001))
    assert bag(vj.vehicle_pricing_at(spark, sf001)) == bag(vh.vehicle_pricing_rows_at(spark, sf001))
    assert bag(vj.vehicle_fact_refresh_at(spark, sf001)) == bag(vh.vehicle_fact_rows_at(spark, sf001))


def test_mall_visitor_vehicle_value(spark, sf001):
    fact = vh.vehicle_fact_rows_at(spark, sf001).collect()
    vals = {}
    for r in fact:
        k = r.ds_placa.replace(" ", "").replace("-", "").upper()
        if r.vl_fipe_numerico is not None:
            vals.setdefault(k, []).append(r.vl_fipe_numerico)
    value = {k: sum(v) / len(v) for k, v in vals.items()}
    con = duckdb.connect()
    visits = {}
    for mall, ts, p in con.execute(
            f"SELECT id_shopping, dt_leitura, placa FROM '{sf001}/plate_reads.parquet'").fetchall():
        if p is None:
            continue
        c = p.replace("-", "").replace(" ", "").upper()
        if not (re.fullmatch(r"[A-Z]{3}[0-9]{4}", c) or re.fullmatch(r"[A-Z]{3}[0-9][A-Z][0-9]{2}", c)):
            continue
        visits.setdefault((mall, ts.date()), set()).add(c)
    got = {(r.id_shopping, r.dia): r for r in vh.mall_visitor_vehicle_value_at(spark, sf001).collect()}
    assert set(got) == set(visits)
    for k, plates in visits.items():
        priced = [float(value[p]) for p in plates if p in value]
        r = got[k]
        assert (r.n_plates, r.n_priced) == (len(plates), len(priced))
        if priced:
            assert r.avg_value == pytest.approx(sum(priced) / len(priced))
        else:
            assert r.avg_value is None


def test_vehicle_priority_batch_and_claim(spark):
    from datetime import datetime

    # Made-up pricing queue rows.
    q = spark.createDataFrame(
        [("A", "M1", 2020, 2020, "N", None, datetime(2025, 6, 10)),
         ("A", "M2", 2020, 2021, "E", "no price", datetime(2025, 1, 1)),
         ("B", "M3", 2019, 2019, "E", "no price", datetime(2025, 3, 1)),
         ("C", "M4", 2018, 2018, "P", None, datetime(2024, 1, 1)),
         ("D", "M5", 2017, 2017, "S", None, datetime(2025, 6, 11))],
        vh.VEHICLE_QUEUE_SCHEMA)
    assert [r.ds_modelo for r in vh.vehicle_priority_batch(q, 3).collect()] == ["M4", "M3", "M2"]
    claimed = {r.ds_modelo: r.ds_status for r in vh.claim_vehicles(q, 3).collect()}
    assert claimed == {"M1": "N", "M2": "P", "M3": "P", "M4": "P", "M5": "S"}
