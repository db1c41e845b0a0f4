"""Align the tokens that two tokenizers make of the same text.

Both token lists cover the same bytes. Places where a token of each list ends cut
them into groups: the smallest stretches that both tokenizers bound alike. Tokens
of one group are linked. How many documents link a pair of ids, over the whole
corpus, tells good matches from chance ones.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from malltide.llm.byte_bpe import SPLIT
from malltide.llm.common import stored
from malltide.session import ship_package
from malltide.sources.tables import read_table

Ids = tuple[int, ...]
#: Most id pairs whose counts are sent to every executor; rarer pairs are joined by shuffling.
COMMON_PAIRS = 200_000
ALIGNED = "n_a long, n_b long, n_groups long, groups string, links array<struct<a:int,b:int,times:long>>"


def byte_of_character() -> dict[str, int]:
    """The bytes that characters of a byte-level vocabulary stand for.

    Printable Latin-1 characters are their own bytes; the other 68 bytes follow from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class TwoTokenizers:
    """A byte-level BPE (A, with a space before the text) and a sentence-piece model (B, which adds one).

    A's ids have to follow the order of its merges.
    """

    def __init__(self, byte_level_json: str, pieces_model: bytes):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        byte_of = byte_of_character()
        ranks = {bytes(map(byte_of.__getitem__, entry)): i for entry, i in json.loads(byte_level_json)["model"]["vocab"].items()}
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.bytes_a = {i: token for token, i in ranks.items()}
        self.b = SentencePieceProcessor(model_proto=pieces_model)
        self.bytes_b = [*map(self.piece_bytes, map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.sizes_a = np.zeros(max(self.bytes_a) + 1, np.int64)
        self.sizes_a[[*self.bytes_a]] = [*map(len, self.bytes_a.values())]
        self.sizes_b = np.array([*map(len, self.bytes_b)])

    @staticmethod
    def piece_bytes(piece: str) -> bytes:
        if re.fullmatch("<0x[0-9A-F]{2}>", piece):
            return bytes([int(piece[3:5], 16)])
        return piece.replace("▁", " ").encode()

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of both tokenizers; none if either list does not spell a space and the text."""
        if not text:
            return [], []
        whole = b" " + text.encode()
        a, b = self.a.encode_ordinary(" " + text), self.b.encode(text)
        same = self.a.decode_bytes(a) == whole == b"".join(map(self.bytes_b.__getitem__, b))
        return (a, b) if same else ([], [])

    def align(self, text: str) -> tuple[tuple[int, int, int], str, dict[int, int]]:
        """Numbers of tokens and groups, the groups as text, and how often each id pair is linked.

        Groups end where tokens of both lists end. Most have one token of each. A pair
        of ids is one number here: a in the upper half of its bits, b in the lower.
        """
        a, b = self.encode(text)
        if not a:
            return (0, 0, 0), "", {}
        ids_a, ids_b = np.array(a), np.array(b)
        ends_a, ends_b = self.sizes_a[ids_a].cumsum(), self.sizes_b[ids_b].cumsum()
        is_end = np.zeros(ends_a[-1] + 1, bool)
        is_end[ends_b] = True
        last_a = np.flatnonzero(is_end[ends_a])
        last_b = ends_b.searchsorted(ends_a[last_a])
        first_a, first_b = (np.append(0, last[:-1] + 1) for last in (last_a, last_b))

        groups = ids_a[last_a] << 32 | ids_b[last_b]
        longer = np.flatnonzero((first_a < last_a) | (first_b < last_b))
        # Longer groups are numbered downwards from -1.
        numbers: dict[tuple[Ids, Ids], int] = {}
        groups[longer] = [
            numbers.setdefault((tuple(a[i:j + 1]), tuple(b[k:m + 1])), -1 - len(numbers))
            for i, j, k, m in zip(*(places[longer].tolist() for places in (first_a, last_a, first_b, last_b)), strict=True)]

        distinct, place, times = np.unique(groups, return_inverse=True, return_counts=True)
        few = len(numbers)
        single, often = distinct[few:], times[few:].tolist()
        names = [as_text(*group) for group in reversed(numbers)]
        names += map("%d|%d".__mod__, zip((single >> 32).tolist(), (single & 0xFFFFFFFF).tolist(), strict=True))
        links = dict(zip(single.tolist(), often, strict=True))
        add_links(links, zip(reversed(numbers), times[:few].tolist(), strict=True))
        return (len(a), len(b), len(groups)), ";".join(map(names.__getitem__, place.tolist())), links


def add_links(links: dict[int, int], groups: Iterable[tuple[tuple[Ids, Ids], int]]) -> None:
    """Add the id pairs of groups, each with the number of times that it occurs, to ``links``.

    Long groups are counted by their distinct ids.
    """
    for (a, b), times in groups:
        if len(a) * len(b) < 50:
            for x in a:
                for y in b:
                    pair = x << 32 | y
                    links[pair] = links.get(pair, 0) + times
        else:
            in_b = Counter(b).items()
            for x, n in Counter(a).items():
                for y, m in in_b:
                    pair = x << 32 | y
                    links[pair] = links.get(pair, 0) + n * m * times


def as_text(a: Ids, b: Ids) -> str:
    return f"{','.join(map(str, a))}|{','.join(map(str, b))}"


@lru_cache(maxsize=1)
def _worker_tokenizers(byte_level_json: str, pieces_model: bytes) -> TwoTokenizers:
    """A worker's tokenizers, kept from task to task."""
    return TwoTokenizers(byte_level_json, pieces_model)


def align_tokens(docs: DataFrame, byte_level_path: str, pieces_path: str) -> DataFrame:
    """``docs`` with the aligned tokens of the column text; added columns replace namesakes.

    Adds n_a and n_b (tokens of each tokenizer), n_groups, groups (``a1,a2|b1;a3|b2``:
    the ids of each group in order) and links: each linked id pair (a, b) and its
    times in the text. Null and empty texts have no tokens, and neither have texts
    that one of the tokenizers changes.
    """
    ship_package(docs.sparkSession)
    with open(byte_level_path, encoding="utf-8") as file:
        byte_level_json = file.read()
    with open(pieces_path, "rb") as file:
        pieces_model = file.read()

    @F.arrow_udf(f"struct<{ALIGNED.replace(' long', ':long').replace(' string', ':string').replace(' array', ':array')}>")
    def align(texts):
        import pyarrow as pa

        tokenizers = _worker_tokenizers(byte_level_json, pieces_model)
        sizes, written, ends, linked, often = [], [], [0], [], []
        for text in texts.to_pylist():
            size, groups, links = tokenizers.align(text)
            sizes.append(size)
            written.append(groups)
            linked.extend(links)
            often.extend(links.values())
            ends.append(len(linked))
        numbers = np.array(linked, np.int64)
        pairs = pa.StructArray.from_arrays(
            [pa.array(numbers >> 32, pa.int32()), pa.array(numbers & 0xFFFFFFFF, pa.int32()), pa.array(often, pa.int64())],
            ["a", "b", "times"])
        counts = [pa.array([size[i] for size in sizes], pa.int64()) for i in range(3)]
        return pa.StructArray.from_arrays(
            [*counts, pa.array(written, pa.string()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)],
            ["n_a", "n_b", "n_groups", "groups", "links"])

    added = ["n_a", "n_b", "n_groups", "groups", "links"]
    kept = [name for name in docs.columns if name not in added]
    aligned = docs.select(*[docs[f"`{name}`"] for name in kept], align(docs["text"]).alias("_aligned"))
    return aligned.select(*[f"`{name}`" for name in kept], "_aligned.*")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, documents, best): how many rows link each id pair, and whether no other b has more for its a."""
    counts = aligned.select(F.explode("links").alias("l")).groupBy("l.a", "l.b").agg(F.count(F.lit(1)).alias("documents"))
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("a")))


def rate_links(aligned: DataFrame, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """``aligned`` without links, but with what the whole corpus says about them.

    Adds n_links (linked tokens of the text), n_best (those whose pair is the most
    frequent one of its a, ties included) and count_sum (documents that have the
    pair, summed over links); rows without links get zeros. These replace namesakes.

    A pair that makes up at least one in ``common_pairs`` of all rows of links is
    common; there cannot be more such pairs than that, so they are sent to every
    executor. Only the others are shuffled.
    """
    names = [name for name in aligned.columns if name not in ("links", "n_links", "n_best", "count_sum")]
    rows = stored(aligned.select(F.struct(*[f"`{name}`" for name in names]).alias("row"), "links",
                                 F.monotonically_increasing_id().alias("id")), "aligned")
    counts = stored(pair_counts(rows), "pair-counts")
    total = counts.agg(F.sum("documents")).first()[0] or 0
    common = F.col("documents") * common_pairs >= total
    linked = rows.select("id", F.explode("links").alias("l")).select("id", "l.*")
    met = linked.join(F.broadcast(counts.where(common)), ["a", "b"], "left")

    def summed(links: DataFrame) -> DataFrame:
        return links.groupBy("id").agg(
            F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("documents")).alias("count_sum"))

    rare = met.where("documents is null").select("id", "a", "b", "times").join(counts.where(~common), ["a", "b"])
    sums = summed(met.where("documents is not null")).union(summed(rare)).groupBy("id").agg(
        *[F.sum(name).alias(name) for name in ("n_links", "n_best", "count_sum")])
    return rows.select("id", "row").join(sums, "id", "left").select(
        "row.*", *[F.coalesce(name, F.lit(0)).alias(name) for name in ("n_links", "n_best", "count_sum")])


def align_documents_at(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of every document of a folder; TOKENIZER_DIR names the tokenizers' folder."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(read_table(spark, folder, "documents").select("doc_id", "text"),
                           os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    rated = rate_links(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links"))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
