"""The strict load keeps whole files out and reports their first bad record."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from malltide.plans.strict_loads import strict_typed_load_at


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_every_file_is_reported_once(spark, request, folder):
    root = request.getfixturevalue(folder)
    keys = [r["s3_key"] for r in strict_typed_load_at(spark, root).collect()]
    files = spark.read.parquet(f"{root}/landed_files.parquet").where("file_key like 'erp/%.csv'")
    assert sorted(keys) == sorted(r["file_key"] for r in files.select("file_key").distinct().collect())
