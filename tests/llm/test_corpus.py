"""Corpus operations on small made-up rows, against plain versions of what they promise."""

from __future__ import annotations

import itertools
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from malltide.llm import (
    chat_format, components, language_id, mixing, packing, quality_net, quality_rules, secret_scan,
    shingle_join, vector_dedup)

SCHEMA = "doc_id long, text string, lang string, source string, size long, n_removed string"
WORDS = "amber birch cedar delta ember fjord grove heath inlet jetty knoll larch marsh north olive pines quartz river".split()


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, repeated and very long texts; ties; column names that the operations also use."""
    shared = prose(1, 60)
    rows = [(1, f"{prose(2, 30)}\n{shared}\n{prose(3, 30)}"), (2, f"{prose(4, 30)}\n{shared}"), (3, None), (4, ""),
            (5, prose(5, 20_000)), (6, prose(6, 80)), (7, prose(6, 80)), (8, prose(6, 80) + " more"), (8, prose(6, 80) + " more"),
            (9, "One"), (10, "one"), (None, prose(7, 40)), (11, " \n\t ")]
    return spark.createDataFrame([(i, t, "en", None if i == 9 else "ab"[(i or 0) % 2], 1, "x") for i, t in rows], SCHEMA)


def test_groups_of_similar_texts(docs):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())

    got = {r.doc_id: r for r in shingle_join.group_similar(docs).collect()}
    sets = {r.doc_id: shingles(r.text) for r in docs.collect()}
    assert all(got[i].n_shingles == len(s) for i, s in sets.items())
    assert {i: r.component_id for i, r in got.items()} == {i: {7: 6, 8: 6, 10: 9}.get(i, i) for i in sets}
    kept = shingle_join.keep_one_of_each_group(docs)
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 6, 9, 11]


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 30)] + [(50, 40), (40, 50), (60, 60)], "a long, b long")
    got = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert got == {i: 1 for i in range(1, 31)} | {40: 40, 50: 40}


def test_mix_meets_targets(docs, spark):
    many = spark.createDataFrame([(i, prose(i, 5 + i % 40), "abc"[i % 3] if i % 7 else None) for i in range(900)],
                                 "doc_id long, text string, source string")
    rows = mixing.mix_sources(many).collect()
    assert rows == mixing.mix_sources(many).collect()
    total = sum(r.size for r in rows)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(total)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=50)
        assert all(r.taken <= 3 * r.size and r.target <= 3 * r.source_size for r in own)
    assert mixing.mix_sources(docs).count() == docs.count()
    assert mixing.mix_sources(docs.where("false")).count() == 0


def test_quality_rules_count_and_judge(docs):
    junk = prose(8, 3) + " " + "same words again " * 100
    rows = {r.doc_id: r for r in quality_rules.judge_quality(
        docs.union(docs.select(F.lit(20), F.lit(junk), "lang", "source", "size", "n_removed").limit(1))).collect()}
    assert rows[20].base_failed and not rows[20].kept and rows[20].n_repeat_words == 300
    assert rows[3].n_words == 0 and rows[3].base_failed and rows[6].kept
    assert quality_rules.judge_quality(docs.where("false")).count() == 0


def test_classifier_learns(spark):
    texts = [(i, prose(i, 100) if i % 2 else "#".join(prose(i, 100).split()), i % 2) for i in range(1, 200)]
    df = spark.createDataFrame([*texts, (500, None, 0), (501, "", 1)], "doc_id long, text string, quality int")
    rated = quality_net.rate_quality(df.select("doc_id", "text"), df.where("doc_id < 120").select("doc_id", "quality"))
    got = {r.doc_id: r for r in rated.collect()}
    assert sum(got[i].predicted == label for i, _, label in texts if i >= 120) >= 78
    assert got[500].score == got[501].score == 0


def test_pipeline_keeps_all_without_bad_examples(docs, spark, scratch_dir):
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    labels.write.parquet(os.path.join(scratch_dir, "labels.parquet"))
    assert corpus_pipeline.drop_low_quality(spark, docs, scratch_dir).count() == docs.count()


def test_score_does_not_depend_on_neighbours():
    rng = np.random.default_rng(0)
    net = quality_net.ByteNet(rng.normal(size=(4, 256, 16)).astype("f4"), rng.normal(size=16).astype("f4"), 0.1)
    texts = [b"", b"ab", prose(1, 400).encode(), b"x" * 129, prose(2, 9).encode(), b""]

    def scores(some):
        return net.scores(np.frombuffer(b"".join(some), dtype=np.uint8), np.cumsum([0, *map(len, some)]), net.pair_tables())

    assert np.allclose(scores(texts), [scores([t])[0] for t in texts])


def test_languages_by_compression(spark):
    other = str.maketrans("abcdefghijklmnopqrstuvwxyz", "zyxwvutsrqponmlkjihgfedcba")
    rows = [(i, prose(i, 40).translate(other) if i % 2 else prose(i, 40), "xy"[i % 2]) for i in range(100)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    known = language_id.collect_dictionaries(df.where("doc_id < 50"))
    odd = spark.createDataFrame([(200, None, None), (201, "12 34", None)], df.schema)
    got = {r.doc_id: r.lang_pred for r in language_id.identify_language(df.union(odd), known).collect()}
    assert all(got[i] == lang for i, _, lang in rows) and got[200] == got[201] == "und"


def test_secrets():
    # Made-up credentials.
    model = secret_scan.RandomnessModel(["9fK2xQ7vLm3ZpR8sTw1Y", "a8Xc0Vb5Nq4Gd7Hj2Lk6"] * 20, WORDS * 20)
    text = 'é Password = "hunter2hunter2" token: abc ' + "0123456789abcdef" * 2 + " AKIA" + "Q" * 12 + " x9K2fQ7vLm3ZqR8sTw5Y amberbirchcedardelta"
    base, more = secret_scan.find_secrets(text, model, 0.5)
    assert [(kind, text[a:b]) for kind, a, b in base] == [
        ("assign", 'Password = "hunter2hunter2'), ("hex", "0123456789abcdef" * 2), ("access", "AKIA" + "Q" * 12)]
    assert [text[a:b] for _, a, b in more] == ["x9K2fQ7vLm3ZqR8sTw5Y"]


def test_chats_read_back(spark):
    # Made-up chats, full of the strings that mark turns.
    hard = r"\### user: </turn> <\/turn> #\## ok" + "\n"
    records = {
        1: ({"prompt": hard, "response": hard}, [("user", hard), ("assistant", hard)]),
        2: ({"instruction": "a", "input": "", "output": "c"}, [("system", "a"), ("user", ""), ("assistant", "c")]),
        3: ({"messages": [{"role": "a: b", "content": hard}]}, [("a: b", hard)]),
        4: ({"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": None}]}, [("user", "q"), ("assistant", "")]),
        5: ({"unknown": 1}, None),
    }
    import json

    df = spark.createDataFrame([(i, json.dumps(r), "x") for i, (r, _) in records.items()] + [(6, None, "x"), (7, "{", "x")],
                               "id int, record string, formatted string")
    got = {r.id: r for r in chat_format.format_chats(df).withColumns({
        "turns": chat_format.read_chat(F.col("formatted")),
        "learned": chat_format.learned_text(F.col("formatted"), F.col("loss_spans"))}).collect()}
    for i, (_, turns) in records.items():
        assert (None if turns is None else [tuple(t) for t in got[i].turns]) == turns or turns is None
        if turns:
            assert [tuple(t) for t in got[i].turns] == turns
            assert got[i].learned == "".join(text for role, text in turns if role == "assistant")
    assert all(got[i].formatted is None for i in (5, 6, 7))


def test_near_vectors_link(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(40, 16))
    near = np.concatenate([base, base[:10] + 0.02 * rng.normal(size=(10, 16)), 2 * base[:5]])
    rows = [(i, [float(x) for x in v], i % 5) for i, v in enumerate(near)]
    odd = [(100, None, 1), (101, [0.0] * 16, 1), (102, [float("nan")] * 16, 1), (103, rows[0][1], None)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    unit = near / np.linalg.norm(near, axis=1, keepdims=True)
    links = {i: 0 for i, *_ in rows + odd}
    for i, j in itertools.permutations(range(len(rows)), 2):
        links[i] += rows[i][2] == rows[j][2] and unit[i] @ unit[j] >= 0.98
    got = {r.vec_id: r for r in vector_dedup.link_vectors(df).collect()}
    assert {i: r.n_links for i, r in got.items()} == links
    assert got[40].component_id == 0 and not got[40].kept and got[0].kept and got[101].kept


def test_packing_places_every_token(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # A made-up text that spells out special tokens.
    spelled = docs.where("doc_id = 0").withColumns({"doc_id": F.lit(7000), "text": F.lit("one<|endoftext|>two, <|startoftext|>.\n<|endoftext")})
    docs = docs.unionByName(spelled)
    rows = packing.pack_documents(docs, path, max_tokens=512, with_ids=True).collect()
    known, tokenizer = packing.WordIds, Tokenizer.from_file(path)
    for doc in docs.where("doc_id < 8 OR doc_id = 7000").collect():
        ids = tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [packing.END_ID]
        own = sorted((r for r in rows if r.doc_id == doc.doc_id), key=lambda r: r.piece)
        assert b"".join(r.ids for r in own) == known.as_bytes(ids) and [r.start for r in own] == list(range(0, len(ids), 512))
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        at = 0
        for r in group:
            assert r.offset == at
            at += r.length
        assert at <= 512


def test_groups_leave_no_half_empty_sequences(spark):
    rng = np.random.default_rng(2)
    lengths = [int(n) for n in rng.integers(1, 30, 3000)]
    pieces = spark.createDataFrame([(i, 0, n, i) for i, n in enumerate(lengths)], "doc_id long, piece int, length long, ids_crc32 long")
    rows = packing.pack_pieces(pieces, 100, group_pieces=50).collect()
    assert sorted(r.doc_id for r in rows) == list(range(3000))
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert filled.get(r.sequence_id, 0) == r.offset
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 100 and len(filled) <= -(-sum(lengths) // 100) + 2
    assert packing.pack_pieces(pieces.where("false"), 100).count() == 0


def test_best_fit_takes_the_tightest_room():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 101, 500)
    sequences, offsets = packing.best_fit(lengths, 100)
    rooms = []
    for i in np.argsort(-lengths, kind="stable"):
        fitting = [room for room in rooms if room >= lengths[i]]
        rooms.append((rooms.pop(rooms.index(min(fitting))) if fitting else 100) - lengths[i])
    assert len(set(sequences)) == len(rooms) and (offsets + lengths <= 100).all()
