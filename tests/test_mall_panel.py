"""The daily mall panel and the run log on small made-up rows, and over whole folders."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from malltide.plans import mall_panel, run_log
from malltide.plans import plate_jobs as pj
from malltide.plans import plates as pl
from malltide.sinks.tablestore import TableStore


def test_panel_has_days_of_any_source(spark):
    monday, next_monday, tuesday = date(2025, 6, 2), date(2025, 6, 9), date(2025, 6, 3)
    visitors = spark.createDataFrame([("PVT", monday, 70), (None, monday, 9)], "ds_sigla string, dia date, entradas long")
    reads = spark.createDataFrame(
        [("PVT", datetime(2025, 6, 3, 8), plate) for plate in ("ABC1234", "abc-1234", "ABC1D23", "bad")]
        + [("XXX", datetime(2025, 6, 3, 8), "ABC1234"), ("PVT", None, "ABC1234")],
        "id_shopping string, dt_leitura timestamp_ntz, placa string")
    sales = spark.createDataFrame(
        [("PVT", monday, Decimal(10)), ("PVT", monday, Decimal(10)), ("PVT", monday, None), ("PVT", next_monday, Decimal(60)),
         ("AUR", monday, None), ("PVT", None, Decimal(1))],
        "id_shopping string, dt_venda date, vl_informado_lojista decimal(15,2)")
    weather = spark.createDataFrame([(1, monday, 2.0, 20.0), (1, monday, 4.0, None), (1, date(2025, 7, 1), 1.0, 1.0)],
                                    "id_cidade int, dt_previsao date, nr_chuva_mm double, nr_temperatura_atual double")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in mall_panel.mall_day_panel(visitors, reads, sales, weather).collect()}
    assert got == {
        ("PVT", monday): (70, None, 20, 3.0, 20.0, 0.5),
        ("PVT", next_monday): (None, None, 60, None, None, 1.5),
        ("PVT", tuesday): (None, 2, None, None, None, None),
        ("AUR", monday): (None, None, None, None, None, None),
    }


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_panel_key_is_unique(spark, request, folder):
    panel = mall_panel.mall_day_panel_at(spark, request.getfixturevalue(folder))
    rows = [tuple(r) for r in panel.select("id_shopping", "dia").collect()]
    assert rows and len(rows) == len(set(rows))


def test_run_log_keeps_earlier_runs_and_failures(spark, tmp_path):
    def broken():
        raise OSError("source is away")

    store = TableStore(spark, str(tmp_path))
    store.replace(pj.QUEUE, spark.createDataFrame([], pl.QUEUE_SCHEMA))
    reads = spark.createDataFrame([("ABC1234",), ("ABC1234",), ("ABC1D23",)], "placa string")
    for day in (1, 2):
        result = pj.run_plate_intake(spark, store, {"gate": lambda: reads, "deck": broken})
        out = run_log.log_run(store, [run_log.intake_summary(result)], datetime(2025, 6, day))
        got = {r.ds_unidade: (r.ds_status, r.n_lidos, r.n_unicos, r.n_inseridos, r.pct_novos) for r in out.collect()}
        new = 2 if day == 1 else 0
        assert got == {"gate": ("success", 3, 2, new, 50.0 * new), None: ("success", 3, 2, new, 50.0 * new),
                       "deck": ("failed", 0, 0, 0, None)}
    assert store.read_appended(run_log.RUN_LOG).count() == 6
