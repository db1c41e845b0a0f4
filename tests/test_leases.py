"""Lease comparisons against their reference SQL and on small made-up rows."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from malltide.plans import leases
from tests.oracle import assert_same_rows, duckdb_over


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,reference", [(leases.same_store_sales_at, leases.SAME_STORE_SALES_SQL),
                                           (leases.lease_expiry_exposure_at, leases.LEASE_EXPIRY_EXPOSURE_SQL)])
def test_matches_reference_sql(spark, request, folder, job, reference):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), duckdb_over(root), reference, tol=1e-6)


def test_only_stores_of_both_years_compare(spark):
    rows = [("a", "202401", 100), ("a", "202501", 150), ("a", "202501", None), ("new", "202501", 900), ("gone", "202401", 70),
            ("blank", "202401", 5), ("blank", "202501", None)]
    sales = spark.createDataFrame([("PVT", lease, lease, month, None if v is None else Decimal(v)) for lease, month, v in rows],
                                  "id_shopping string, id_contrato string, id_luc string, dt_competencia string, vl_informado_lojista decimal(15,2)")
    units = spark.createDataFrame([("PVT", "a", None), ("PVT", "gone", "FOOD")], "id_shopping string, id_luc string, ds_subtipo_luc string")
    assert [tuple(r) for r in leases.same_store_sales(sales, units).collect()] == [("PVT", None, "202501", 1, 150, 100, 1050, 0.5)]


def test_a_contract_counts_once(spark):
    def table(rows, schema):
        return spark.createDataFrame(rows, schema)

    area = Decimal(50)
    units = table([("PVT", unit, None, "LOJA", "FOOD", "L1", area, area, "A", None) for unit in "xyz"],
                  "id_shopping string, id_luc string, id_luc_planta string, ds_tipo_luc string, ds_subtipo_luc string, ds_nivel string, "
                  "qt_metragem decimal(12,2), vitrine decimal(12,2), id_status string, dt_desativacao date")
    contracts = table([("PVT", "1", date(2025, 8, 1)), ("PVT", "2", date(2025, 6, 14)), ("PVT", "2", date(2025, 6, 14))],
                      "id_shopping string, id_contrato string, dt_fim_formal date")
    occupancy = table([("PVT", c, u, "202505", "P", "LOJA", "FOOD", area) for c, u in ("1x", "1y", "2z")],
                      "id_shopping string, id_contrato string, id_luc string, dt_competencia string, id_tipo string, ds_tipo_luc string, "
                      "ds_subtipo_luc string, qt_metragem decimal(12,2)")
    billing = table([("PVT", "1", u, "202505", date(2025, 5, 5), "200001", Decimal(10)) for u in "xy"],
                    "id_shopping string, id_contrato string, id_luc string, dt_competencia string, dt_referencia date, id_conta string, "
                    "vl_faturado decimal(15,2)")
    got = {r.trimestre: tuple(r)[2:] for r in leases.lease_expiry_exposure(units, contracts, occupancy, billing).collect()}
    assert got == {"2025-Q3": (1, 100, 20, pytest.approx(2 / 3)), "vencido": (1, 50, None, pytest.approx(1 / 3))}
