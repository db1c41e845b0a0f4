"""Byte-level BPE and token alignment on small made-up rows, against public tokenizers and brute force."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from malltide.llm import byte_bpe, token_alignment

TOKENIZERS = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken")
TEXTS = [None, "", " ", "a", "It's 12 o'clock, isn't it?\n\n  Yes!\t ", "<|endoftext|> stays text", "日本語のテキスト 中文", "naïve café 😀😀",
         "x" * 3000 + "yx" * 2000, "▁ is a sign of its own", "tabs\t\tand  \x1c  odd　spaces \x85", "It's 12 o'clock, isn't it?\n\n  Yes!\t "]


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, long and repeated texts, and columns named like the results."""
    rows = [(i, text, "x", "y") for i, text in enumerate(TEXTS)] + [(3, "a", "x", "y"), (None, "a b", "x", "y")]
    return spark.createDataFrame(rows, "doc_id long, text string, token_ids string, groups string")


def test_encoding_equals_merging_by_rank():
    import tiktoken

    ranks = byte_bpe.read_ranks(open(RANKS, "rb").read())
    own, public = byte_bpe.ByteBpe(ranks), tiktoken.Encoding("public", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    alphabets = ["ab", "etaoin shrdlu.,", "aab ", "日本語中文的", "0123 \n\t", "😀é ñ'", " \t\x1c\x1fa!\n\x85　's", "ßüö der Über"]
    texts = [t for t in TEXTS if t] + ["".join(rng.choices(rng.choice(alphabets), k=rng.randrange(60))) for _ in range(3000)]
    assert [own.encode(t).tolist() for t in texts] == [public.encode_ordinary(t) for t in texts]
    assert all(byte_bpe.merged(t.encode(), ranks) == [own.tokens[i] for i in own.encode_piece(t.encode())]
               for t in ("aaaaaaa", "therefore", "ünïcödé") if t.encode() not in ranks)


def test_documents_decode_to_their_bytes(docs):
    both = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, RANKS), RANKS)
    assert set(both.columns) == {*docs.columns, "decoded"}
    assert [bytes(r.decoded).decode() for r in both.collect()] == [r.text or "" for r in docs.collect()]
    assert byte_bpe.encode_documents(docs.where("false"), RANKS).count() == 0


def aligned(docs):
    return token_alignment.align_tokens(docs, os.path.join(TOKENIZERS, "byte_bpe_50k.json"), os.path.join(TOKENIZERS, "piece_bpe_32k.model"))


def expected_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    """Groups found by walking along both token lists."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    if not text or "▁" in text:
        return []
    byte_of = token_alignment.byte_of_character()
    left = [(i, len(bytes(byte_of[c] for c in a.id_to_token(i)))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    right = [(i, len(token_alignment.TwoTokenizers.piece_bytes(b.id_to_piece(i)))) for i in b.encode(text)]
    groups, ahead = [([], [])], 0
    while left or right:
        (token, size), side = (left.pop(0), 0) if ahead <= 0 and left else (right.pop(0), 1)
        groups[-1][side].append(token)
        ahead += -size if side else size
        if ahead == 0:
            groups.append(([], []))
    return groups[:-1]


def test_alignment_equals_brute_force(docs):
    wanted = {r.doc_id: expected_groups(r.text) for r in docs.collect()}
    links = {i: Counter((x, y) for a, b in groups for x in a for y in b) for i, groups in wanted.items()}
    # Document 3 is there twice.
    documents = Counter(pair for i, pairs in links.items() for pair in pairs for _ in range(1 + (i == 3)))
    best = {a: max(n for (x, _), n in documents.items() if x == a) for a, _ in documents}
    for common_pairs in (1, 200_000):
        rows = token_alignment.rate_links(aligned(docs), common_pairs).collect()
        assert len(rows) == docs.count()
        for r in rows:
            groups, pairs = wanted[r.doc_id], links[r.doc_id]
            assert r.groups == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
            assert (r.n_a, r.n_b, r.n_groups) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups))
            assert (r.n_links, r.count_sum) == (pairs.total(), sum(n * documents[p] for p, n in pairs.items()))
            assert r.n_best == sum(n for (a, b), n in pairs.items() if documents[a, b] == best[a])
    assert token_alignment.rate_links(aligned(docs.where("false"))).count() == 0


def test_registered_forms_read_whole_tables(spark, odd):
    n = spark.read.parquet(f"{odd}/documents.parquet").count()
    rows = byte_bpe.encode_documents_at(spark, odd).join(
        spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "doc_id").collect()
    assert len(rows) == n and all(r.decoded_sha256 == sha256(r.text.encode()).hexdigest() for r in rows)
