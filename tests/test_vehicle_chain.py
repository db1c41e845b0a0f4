"""The vehicle chain's funnel and the audit of its price matches, against plain versions of their rules."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from malltide.plans import plate_jobs as pj
from malltide.plans import plates as pl
from malltide.plans import vehicle_funnel as vf
from malltide.plans import vehicle_jobs as vj
from malltide.plans import vehicles as vh
from malltide.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_funnel_counts_every_plate_once(spark, request, folder):
    root = request.getfixturevalue(folder)
    t = Tables(spark, root)
    priced = {r.ds_placa for r in vj.vehicle_fact_refresh_at(spark, root).select("ds_placa").collect()}
    detailed = {r.ds_placa for r in pl.vehicle_detail_rows(t.api_responses).collect()}
    queue = {r.ds_placa: r for r in pj.plate_enrichment_at(spark, root).collect()}
    seen = defaultdict(set)
    for r in pl.intake_candidates(t.plate_reads.withColumn("ds_origem", F.col("id_shopping"))).where("not _too_long").collect():
        for mall in (r.ds_origem, None):
            seen[mall].add(r.ds_placa)
    want = defaultdict(int)
    names = {"S": "looked_up", "I": "invalid"}
    for mall, plates in seen.items():
        for p in plates:
            known = queue.get(p)
            stage = "priced" if p in priced else "detailed" if p in detailed else names.get(known.ds_status, "pending") if known else "new"
            want[mall, stage, known.ds_motivo_erro if stage == "invalid" else None] += 1
    got = {tuple(r)[:3]: (r.n_placas, r.parcela) for r in vf.vehicle_chain_funnel_at(spark, root).collect()}
    assert got == {key: (n, pytest.approx(n / len(seen[key[0]]))) for key, n in want.items()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_price_audit(spark, request, folder):
    root = request.getfixturevalue(folder)
    t = Tables(spark, root)
    audit = vh.price_match_audit_at(spark, root).cache()
    prices = vj.vehicle_pricing_at(spark, root)
    assert audit.count() == prices.count() > 0
    assert audit.select(*vh.PRICE_KEY, "vl_fipe_numerico").exceptAll(prices.select(*vh.PRICE_KEY, "vl_fipe_numerico")).count() == 0
    assert audit.where("n_candidatos < 1 or n_placas < 1 or vl_minimo > vl_fipe_numerico or vl_maximo < vl_fipe_numerico").count() == 0
    # The rivals of each vehicle, found one vehicle at a time.
    entries = t.vehicle_catalog.collect()
    for r in audit.orderBy(F.xxhash64(*vh.PRICE_KEY)).limit(60).collect():
        words, models = r.ds_modelo.split(), [e for e in entries if e.brand_code == r.cd_marca_fipe]
        named = [e for e in models if all(w in e.model_label.upper() for w in words)] or [e for e in models if words[0] in e.model_label.upper()]
        rivals = [e for e in named if e.year_pos is not None and str(r.nr_ano_modelo) == (
            e.year_code.split("-")[0] if "-" in (e.year_code or "") else e.year_label.split(" ")[0])]
        assert r.n_candidatos == len({e.model_code for e in rivals})
        assert r.cd_autenticacao in {e.auth_code for e in rivals if (e.model_code, e.year_code) == (r.cd_modelo_fipe, r.cd_ano_combustivel)}
        values = [float(e.price_text[3:].replace(".", "").replace(",", ".")) for e in rivals if (e.price_text or "").startswith("R$ ")]
        assert (float(r.vl_minimo), float(r.vl_maximo)) == (min(values), max(values)) if values else r.vl_minimo is None
