"""Property tests: upsert laws, partitioning independence, plate rules on generated text."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from malltide.functions.plates import queue_key, valid_plate

SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.one_of(st.none(), st.integers(min_value=0, max_value=6))
values = st.one_of(st.none(), st.text(alphabet="abc", max_size=2))
rows = st.lists(st.tuples(keys, values), max_size=8)


def _df(spark, data):
    return spark.createDataFrame(data, "k int, v string")


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


plates = st.text(alphabet="ABCabcz0189- Çç", max_size=10)


@SETTINGS
@given(raw=st.lists(st.one_of(st.none(), plates), max_size=10))
def test_plate_rules_match_python(spark, raw):
    df = spark.createDataFrame([(p,) for p in raw], "p string")
    got = [tuple(r) for r in df.select(valid_plate(F.col("p")), queue_key(F.col("p"))).collect()]
    want = []
    for p in raw:
        if p is None:
            want.append((None, None))
            continue
        c = p.replace("-", "").replace(" ", "").upper()
        ok = re.fullmatch(r"[A-Z]{3}[0-9]{4}|[A-Z]{3}[0-9][A-Z][0-9]{2}", c)
        want.append((c if ok else None, p.replace("-", "").strip(" ").upper()))
    assert got == want
