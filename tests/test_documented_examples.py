"""Small, hand-built cases for the rules the jobs rely on (all rows made up for the test)."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from malltide.functions import values as V
from malltide.plans import plates as pl
from malltide.plans import rent_roll as rr

API_SCHEMA = ("request_id bigint, service string, endpoint string, request_key string, attempt int, "
              "page_offset int, http_status int, body string, request_params string, "
              "requested_at timestamp_ntz")


def test_year_cleaning(spark):
    df = spark.createDataFrame([('{"y": "2020"}',), ('{"y": 2020.9}',), ('{"y": "2020.0"}',),
                                ('{"y": "****"}',), ('{"y": "20**"}',), ('{"y": 1899}',)], "b string")
    got = [r[0] for r in df.select(V.clean_year(F.try_parse_json("b"), "$.y")).collect()]
    assert got == [2020, 2020, None, None, None, None]


def test_brl_prices_months_and_title_case(spark):
    df = spark.createDataFrame(
        [("R$ 99.999,00", "Março de 2025 ", "ONIX 1.0 12v flex/aut."),
         ("n/d", "foo de 2025", None), (None, "maio de x", None), ("R$ 1,5", "maio/2025", None)],
        "p string, m string, t string")
    month, year = V.parse_reference_month(F.col("m"))
    rows = df.select(V.parse_brl(F.col("p")), month, year, V.title_case(F.col("t"))).collect()
    assert [tuple(r) for r in rows] == [
        (Decimal("99999.00"), 3, 2025, "Onix 1.0 12V Flex/Aut."),
        (None, None, 2025, None),
        (None, 5, None, None),
        (Decimal("1.50"), None, None, None),
    ]


def _api(spark, rows):
    at = datetime(2025, 6, 14, 10, 0)
    return spark.createDataFrame(
        [(i, "plates", ep, key, att, None, st, body, None, at) for i, (key, ep, att, st, body)
         in enumerate(rows)], API_SCHEMA)


def test_throttled_lookups(spark):
    ok_post = '{"status": true, "id": "x1"}'
    found = '{"status": true, "data": {"encontrado": true, "marca": "M", "modelo": "X"}}'
    rows = [("ABC1234", "plate_post", 1, 429, None), ("ABC1234", "plate_post", 2, 429, None),
            ("ABC1234", "plate_post", 3, 200, ok_post), ("ABC1234", "plate_get", 3, 200, found)]
    rows += [("DEF1234", "plate_post", a, 429, None) for a in range(1, 6)]
    rows += [("GHI1234", "plate_post", 1, 404, None), ("AB12", "plate_post", 1, 200, ok_post),
             ("JKL1234", "plate_post", 1, 200, '{"status": true}'),
             ("MNO1234", "plate_post", 1, 200, ok_post),
             ("MNO1234", "plate_get", 1, 200, '{"status": true, "data": {"encontrado": false}}'),
             ("PQR1234", "plate_post", 1, 503, None)]
    got = {r.ds_placa: (r.ds_status, r.ds_motivo_erro)
           for r in pl.plate_lookup_outcomes(_api(spark, rows)).collect()}
    assert got == {
        "ABC1234": ("S", None), "DEF1234": ("E", None), "GHI1234": ("I", "404_NOT_FOUND"),
        "AB12": ("I", "INVALID_PLATE_FORMAT"), "JKL1234": ("I", "NO_ID_RETURNED"),
        "MNO1234": ("I", "NOT_FOUND_IN_DATABASE"), "PQR1234": ("I", "503_SERVER_ERROR"),
    }


def test_priority_order(spark):
    q = spark.createDataFrame(
        [("N1", "N", datetime(2025, 6, 10)), ("E1", "E", datetime(2025, 1, 1)),
         ("E2", "E", datetime(2025, 3, 1)), ("P1", "P", datetime(2024, 1, 1))],
        "ds_placa string, ds_status string, dt_insercao timestamp_ntz").select(
        "ds_placa", "ds_status", F.lit(None).cast("string").alias("ds_motivo_erro"),
        F.lit(0).alias("nr_tentativas"), F.lit(None).cast("timestamp_ntz").alias("dt_coleta"),
        "dt_insercao")
    assert [r.ds_placa for r in pl.priority_batch(q, 3).collect()] == ["P1", "E2", "E1"]


def test_account_buckets_example(spark):
    # 200102 bills 300 in one month; 200001 bills 30 in each of three months.
    rows = [("PVT", "C1", "U1", "202501", date(2025, 1, 5), "200102", Decimal("300.00"))]
    rows += [("PVT", "C1", "U1", m, date(2025, int(m[-2:]), 5), "200001", Decimal("30.00"))
             for m in ("202501", "202502", "202503")]
    billing = spark.createDataFrame(
        rows, "id_shopping string, id_contrato string, id_luc string, dt_competencia string, "
              "dt_referencia date, id_conta string, vl_faturado decimal(15,2)")
    r = rr.account_buckets(billing, rr.RentRollParams(as_of=date(2025, 4, 15))).collect()[0]
    assert (r.amm, r.condominio, r.aluguel_variavel, r.co_percentual) == \
        (Decimal("100.00"), Decimal("30.00"), None, Decimal("0.00"))


def test_per_area_ratio_rules(spark):
    df = spark.createDataFrame([(Decimal("100"), Decimal("0")), (None, Decimal("0")),
                                (Decimal("100"), None), (Decimal("1.006"), Decimal("0.50"))],
                               "v decimal(20,3), a decimal(12,2)")
    got = [r[0] for r in df.select(rr.per_area(F.col("v"), F.col("a"))).collect()]
    assert got == [Decimal("0.00"), Decimal("0.00"), None, Decimal("2.01")]


def test_plate_queue_keys(spark):
    df = spark.createDataFrame([("abc-1234",), ("AB-1234",), ("abc 1234",), (" xyz9876 ",)], "p string")
    keys = pl.plate_intake(df.select(F.lit("src").alias("ds_origem"), F.col("p").alias("placa")),
                           spark.createDataFrame([("XYZ9876",)], "ds_placa string"))
    assert sorted(r.ds_placa for r in keys.collect()) == ["ABC 1234", "ABC1234"]
