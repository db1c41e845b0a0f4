"""Byte-level BPE in linear time, without replaying merges.

A list of tokens is what merging by rank makes of a piece of text exactly if
merging the bytes of each two neighbours gives those two again: merges on both
sides of a border do not see each other until one crosses it. So it is enough to
walk through a piece, take the longest token that goes with the one before, and
step back where none does. What is known about two neighbours is remembered.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterable, Mapping
from functools import lru_cache
from itertools import islice, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from malltide.session import ship_package
from malltide.sources.tables import read_table

#: How texts are split before encoding: contractions, words, numbers, other signs, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A border of the split lies before all white space that follows something else, so texts
#: can be cut there first. The four separators U+001C to U+001F count as signs in the split.
WORDS = r"[^\S\x1C-\x1F]*[\S\x1C-\x1F]+|\s+"
#: Words and neighbours that a worker remembers, and the longest such word in characters.
KNOWN_WORDS = 800_000
KNOWN_PAIRS = 500_000
KNOWN_LENGTH = 40


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token ids by their bytes, from a file with a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


def merged(data: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """``data`` after merging neighbours by rank, the first of equal ones first."""
    never = len(ranks) + 1
    parts = [data[i:i + 1] for i in range(len(data))]
    order = [ranks.get(left + right, never) for left, right in pairwise(parts)]
    while order and (rank := min(order)) < never:
        i = order.index(rank)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
        del order[i]
        for j in range(max(0, i - 1), min(i + 1, len(order))):
            order[j] = ranks.get(parts[j] + parts[j + 1], never)
    return parts


class Neighbours(dict):
    """Whether two tokens (left << 20 | right) can stand side by side, worked out when first asked for."""

    def __init__(self, ranks: Mapping[bytes, int], tokens: Mapping[int, bytes]):
        super().__init__()
        self.ranks, self.tokens = ranks, tokens

    def __missing__(self, pair: int) -> bool:
        if len(self) >= KNOWN_PAIRS:
            self.clear()
        left, right = self.tokens[pair >> 20], self.tokens[pair & (1 << 20) - 1]
        fit = self[pair] = left + right not in self.ranks and merged(left + right, self.ranks) == [left, right]
        return fit


class ByteBpe(dict):
    """Encoder and decoder for one table of ranks (under 2**20).

    As a dictionary it holds the ids of words, four bytes each, worked out when first asked for.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        import ahocorasick
        import regex

        super().__init__()
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(SPLIT)
        self.words = re.compile(WORDS)
        self.fit = Neighbours(ranks, self.tokens)
        #: By rank, a token's size and the longest other token that it starts with (none for single bytes).
        self.sizes, self.shorter = [0] * (max(self.tokens) + 1), [None] * (max(self.tokens) + 1)
        for token, rank in ranks.items():
            self.sizes[rank] = len(token)
            self.shorter[rank] = next((ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in ranks), None)
        # The automaton takes text, and Latin-1 has one character for each byte.
        self.finder = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.finder.add_word(token.decode("latin-1"), rank)
        self.finder.make_automaton()

    def encode_piece(self, data: bytes) -> list[int]:
        """Token ids of one piece of the split."""
        if data in self.ranks:
            return [self.ranks[data]]
        fit, sizes, shorter = self.fit, self.sizes, self.shorter
        # The longest token not yet tried from each place on. None is tried twice: only one path leads to a place.
        ahead: list[int | None] = [None] * len(data)
        for end, token in self.finder.iter(data.decode("latin-1")):
            ahead[end + 1 - sizes[token]] = token
        at, path = 0, []
        while at < len(data):
            token = ahead[at]
            if token is None:
                at -= sizes[path.pop()]
                continue
            ahead[at] = shorter[token]
            if not path or fit[path[-1] << 20 | token]:
                path.append(token)
                at += sizes[token]
        return path

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(".,")
        if letters.removeprefix(" ").isalpha():
            # A word and the signs after it are pieces of their own.
            ids = self[letters] + self[word[len(letters):]] if letters != word else self.as_bytes(self.encode_piece(word.encode()))
        else:
            ids = self.as_bytes(i for piece in self.split.findall(word) for i in self.encode_piece(piece.encode()))
        if len(word) <= KNOWN_LENGTH:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = ids
        return ids

    @staticmethod
    def as_bytes(ids: Iterable[int]) -> bytes:
        return array("i", ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, self.words.findall(text))), np.int32)

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def _worker_bpe(lines: bytes) -> ByteBpe:
    """A worker's encoder, kept from task to task."""
    return ByteBpe(read_ranks(lines))


def encoded(text: Column, lines: bytes) -> Column:
    """Token ids of a text; none for null."""

    @F.arrow_udf("array<int>")
    def encode(texts):
        import pyarrow as pa

        bpe = _worker_bpe(lines)
        ids = [bpe.encode(text or "") for text in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, ids)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate([*ids, np.zeros(0, np.int32)]))

    return encode(text)


def decoded(ids: Column, lines: bytes) -> Column:
    """The bytes that token ids stand for; null for null."""

    @F.arrow_udf("binary")
    def decode(rows):
        import pyarrow as pa

        # One list for all rows: Arrow makes Python numbers of nested lists one by one.
        sizes = rows.value_lengths().to_pylist()
        ids, bpe = iter(rows.flatten().to_numpy().tolist()), _worker_bpe(lines)
        return pa.array([None if size is None else bpe.decode(islice(ids, size)) for size in sizes], pa.binary())

    return decode(ids)


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``docs`` with token_ids, the ids of the column text; it replaces a column of that name.

    Null and empty texts get an empty list. Strings that look like special tokens
    are text like any other. The file of ranks is read where Spark's driver runs.
    """
    ship_package(docs.sparkSession)
    with open(ranks_path, "rb") as file:
        lines = file.read()
    kept = [docs[f"`{name}`"] for name in docs.columns if name != "token_ids"]
    return docs.select(*kept, encoded(docs["text"], lines).alias("token_ids"))


def decode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``docs`` with decoded, the bytes of the column token_ids; it replaces a column of that name.

    Null stays null; an id that is not in the file of ranks is an error.
    """
    ship_package(docs.sparkSession)
    with open(ranks_path, "rb") as file:
        lines = file.read()
    kept = [docs[f"`{name}`"] for name in docs.columns if name != "decoded"]
    return docs.select(*kept, decoded(docs["token_ids"], lines).alias("decoded"))


def encode_documents_at(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    both = decode_documents(encode_documents(docs, ranks), ranks)
    return both.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
