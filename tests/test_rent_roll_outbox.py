"""The outbox of rent-roll envelopes on small made-up reports, and over a whole folder."""

from __future__ import annotations

from datetime import date

from malltide.plans import rent_roll_outbox as outbox
from malltide.sinks.tablestore import TableStore


def test_only_changed_malls_are_queued_and_sent_once(spark, tmp_path):
    def report(*rows):
        return spark.createDataFrame(rows, "shopping string, luc string, abl double")

    def queued():
        return {(r.dia.day, r.shopping): (r.n_items, r.n_novos, r.n_removidos) for r in store.read_appended(outbox.OUTBOX).collect()}

    store = TableStore(spark, str(tmp_path))
    outbox.queue_changed(store, report(("PVT", "1", 5.0), ("PVT", "1", 5.0), ("AUR", "1", None)), date(2025, 6, 1))
    outbox.queue_changed(store, report(("AUR", "1", None), ("PVT", "1", 5.0), ("PVT", "1", 5.0)), date(2025, 6, 2))
    third = report(("PVT", "1", 5.0), ("PVT", None, 5.0), ("PVT", "2", 1.0))
    outbox.queue_changed(store, third, date(2025, 6, 3))
    expected = {(1, "PVT"): (2, 2, 0), (1, "AUR"): (1, 1, 0), (3, "PVT"): (3, 2, 1)}
    assert queued() == expected
    keys = {r.chave_envio for r in outbox.unsent(store).collect()}
    assert len(keys) == 3

    outbox.record_receipts(store, outbox.unsent(store).where("dia < '2025-06-03'").select("chave_envio"), "1")
    waiting = outbox.unsent(store).collect()
    assert [(r.shopping, r.n_items) for r in waiting] == [("PVT", 3)] and '"luc":null' in waiting[0].payload
    outbox.queue_changed(store, third, date(2025, 6, 3))
    assert queued() == expected and [r.chave_envio for r in outbox.unsent(store).collect()] == [waiting[0].chave_envio]


def test_counts_add_up_from_envelope_to_envelope(spark, sf0001):
    rows = outbox.rent_roll_outbox_at(spark, sf0001).orderBy("shopping", "dia").collect()
    assert rows and len({r.chave_envio for r in rows}) == len(rows)
    before = {}
    for r in rows:
        assert r.n_items == before.get(r.shopping, 0) + r.n_novos - r.n_removidos
        before[r.shopping] = r.n_items
