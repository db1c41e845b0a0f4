"""Tokenize documents and pack them into training sequences of a fixed length.

Pieces are dealt at random into groups of a few thousand. Each group is packed
by itself, longest pieces first, each into the fullest sequence that still has
room (best-fit decreasing). The pieces of sequences that stay partly filled meet
those of other groups in a further round, so the result is close to what one packer
would reach for all.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache, reduce
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from malltide.llm.common import stored
from malltide.session import ship_package
from malltide.sources.tables import read_table

MAX_TOKENS = 4096
END_ID = 1
GROUP_PIECES = 4096
#: Sequences with more room than this share go to a further round; after so many rounds they stay as they are.
LOOSE_SHARE = 1 / 16
ROUNDS = 3
#: Words whose ids a worker remembers, and the longest of them in characters.
KNOWN_WORDS = 200_000
KNOWN_LENGTH = 40


class WordIds(dict):
    """Token ids of words (as bytes, four for each id), worked out when first asked for.

    The tokenizer splits texts at white space and between letters and other
    characters, so ids of parts can be joined.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        stem = word.rstrip(".,")
        if stem and stem != word and stem[-1].isalpha():
            ids = self[stem] + self[word[len(stem):]]
        elif word.isascii() and word.isalpha():
            low = word.lower()
            ids = self[low] if low != word else self.as_bytes([t.id for t in self.tokenizer.model.tokenize(word)])
        else:
            ids = self.as_bytes(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if len(word) <= KNOWN_LENGTH:
            self[word] = ids
        return ids

    @staticmethod
    def as_bytes(ids: list[int]) -> bytes:
        return np.array(ids, dtype="<u4").tobytes()

    def of_text(self, text: str) -> bytes:
        words = chain.from_iterable(line.split(" ") for line in text.split("\n"))
        return b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def word_ids(tokenizer_json: str) -> WordIds:
    """A worker's word ids, kept from task to task."""
    return WordIds(tokenizer_json)


def pieces_of(text: Column, tokenizer_json: str, max_tokens: int, with_ids: bool) -> Column:
    """The pieces of a text: (start, length, ids_crc32) and, if wanted, its ids."""
    kind = "start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    end = WordIds.as_bytes([END_ID])

    @F.pandas_udf(f"array<struct<{kind.replace(' long', ':long').replace(' binary', ':binary')}>>")
    def cut(texts):
        import pandas as pd

        known = word_ids(tokenizer_json)
        rows = []
        for text in texts:
            ids = known.of_text(text or "") + end
            parts = [(at, ids[at:at + 4 * max_tokens]) for at in range(0, len(ids), 4 * max_tokens)]
            rows.append([{"start": at // 4, "length": len(part) // 4, "ids_crc32": zlib.crc32(part)}
                         | ({"ids": part} if with_ids else {}) for at, part in parts])
        return pd.Series(rows)

    return cut(text)


class TightestFit:
    """Open sequences by room left; a segment tree finds the least room that is enough."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = bytearray(2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, sequence: int, room: int) -> None:
        self.open[room].append(sequence)
        node = self.leaves + room
        while node and not self.filled[node]:
            self.filled[node] = 1
            node //= 2

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (sequence, room) with the least room of at least ``length``."""
        node = self.leaves + length
        if not self.filled[node]:
            while node > 1 and (node % 2 or not self.filled[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        sequence = self.open[room].pop()
        if not self.open[room]:
            self.filled[node] = 0
            while node > 1 and not self.filled[node ^ 1]:
                node //= 2
                self.filled[node] = 0
        return sequence, room


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each length, packed longest first."""
    sequences, offsets = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    rooms, n = TightestFit(capacity), 0
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        found = rooms.take(length)
        if found is None:
            found, n = (n, capacity), n + 1
        sequences[i], offsets[i] = found[0], capacity - found[1]
        if found[1] > length:
            rooms.add(found[0], found[1] - length)
    return sequences, offsets


def group_packer(number: int, capacity: int):
    """What packs one group of pieces in round ``number``."""

    def pack(key, rows):
        lengths = rows["length"].to_numpy()
        sequences, offsets = best_fit(lengths, capacity)
        room = capacity - np.bincount(sequences, weights=lengths)
        return rows.drop(columns="dealt_to").assign(
            sequence_id=(number << 56) + (int(key[0]) << 24) + sequences, offset=offsets,
            loose=room[sequences] > capacity * LOOSE_SHARE)

    return pack


def pack_pieces(pieces: DataFrame, capacity: int, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with sequence_id and offset, in sequences of up to ``capacity``.

    Needs doc_id, piece, length and ids_crc32. No group has many more than
    ``group_pieces`` pieces, however many there are.
    """
    placed = pieces.schema.add("sequence_id", "long").add("offset", "long").add("loose", "boolean")
    done, rest = [], pieces
    for number in range(ROUNDS):
        groups = max(1, -(-rest.count() // group_pieces))

        dealt = rest.withColumn("dealt_to", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.lit(number)), F.lit(groups)))
        packed = dealt.groupBy("dealt_to").applyInPandas(group_packer(number, capacity), placed)
        if groups == 1 or number == ROUNDS - 1:
            return reduce(DataFrame.unionByName, done, packed.drop("loose"))
        packed = stored(packed, "packed-pieces")
        done.append(packed.where("NOT loose").drop("loose"))
        rest = packed.where("loose").select(pieces.columns)


def pack_documents(docs: DataFrame, tokenizer_path: str, max_tokens: int = MAX_TOKENS, with_ids: bool = False) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    A document's ids are those of its text and an end id. Longer ones are cut
    every ``max_tokens`` ids. Returns doc_id, piece, start, length, ids_crc32 (of
    the ids as little-endian 32-bit numbers), sequence_id and offset, and with
    ``with_ids`` the ids themselves; other columns are left out. Null and empty
    texts have the end id only. Rows that repeat a doc_id are documents of their own.
    The tokenizer's special tokens count as such where a text spells them out.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    spark = docs.sparkSession
    ship_package(spark)
    cut = docs.select("doc_id", F.posexplode(pieces_of(F.col("text"), tokenizer_json, max_tokens, with_ids))
                      .alias("piece", "part")).select("doc_id", "piece", "part.*")
    if with_ids:
        cut = cut.withColumn("row", F.monotonically_increasing_id())
    pieces = stored(cut, "pieces")
    columns = [*pieces.drop("row", "ids").columns, *["ids"] * with_ids, "sequence_id", "offset"]
    # Ids are far larger than lengths, so they stay out of the groups and meet their places afterwards.
    packed = pack_pieces(pieces.drop("ids"), max_tokens)
    return (packed.join(pieces.select("row", "ids"), "row") if with_ids else packed).select(columns)


def pack_documents_at(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder, packed; TOKENIZER_DIR names the tokenizers' folder."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
