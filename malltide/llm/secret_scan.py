"""Find secrets in texts: fixed patterns, and strings that look random.

Passwords and keys follow few patterns, but most are random strings. Two Markov
models of neighbouring characters, one of random strings and one of ordinary
identifiers, give a candidate two probabilities; the logarithm of their ratio
tells which it resembles.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from malltide.llm.common import sampled
from malltide.session import ship_package
from malltide.sources.tables import read_table

ASSIGN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "random")

Span = tuple[str, int, int]


def base_spans(text: str, candidates: list[tuple[int, int]]) -> list[Span]:
    """Spans (kind, start, end) of the fixed patterns.

    An assignment counts from the name to the end of its value, which has 8
    characters or more. Access keys and hexadecimal strings lie within
    ``candidates``, the runs of 16 or more characters that secrets are made of.
    """
    found = []
    if "=" in text or ":" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    for start, end in candidates:
        if end - start >= 32:
            found += [("hex", *m.span()) for m in HEX.finditer(text, start, end)]
    return found


class RandomnessModel:
    """Log-likelihood ratio of random strings to ordinary identifiers, by neighbouring characters."""

    def __init__(self, random_strings: Iterable[str], identifiers: Iterable[str]):
        ratio = self.transitions(random_strings) - self.transitions(identifiers)
        self.ratio = ratio.astype(np.float32)

    @staticmethod
    def transitions(strings: Iterable[str]) -> np.ndarray:
        """Log-probability of each ASCII character after each other one; every pair is taken as seen once."""
        counts = np.full((128, 128), 1.0)
        for string in strings:
            codes = np.frombuffer(string.encode("ascii", "ignore"), dtype=np.uint8)
            np.add.at(counts, (codes[:-1], codes[1:]), 1)
        return np.log(counts / counts.sum(axis=1, keepdims=True))

    def score(self, string: str) -> float:
        """Mean ratio per character pair; above 0: more like a random string."""
        codes = np.frombuffer(string.encode("ascii", "ignore"), dtype=np.uint8)
        return float(self.ratio[codes[:-1], codes[1:]].mean()) if len(codes) > 1 else 0.0


def labelled_samples(docs: DataFrame, rows: int = 3000, seed: int = 11) -> tuple[list[str], list[str]]:
    """Random strings and ordinary identifiers, from about ``rows`` texts fetched to the driver.

    The values of fixed patterns are labelled random, other words as ordinary.
    """
    random_strings, identifiers = [], []
    pattern = re.compile(r"[A-Za-z0-9+/_=-]{6,}")
    texts = sampled(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), rows, "doc_id", seed)
    for row in sorted(texts.collect(), key=lambda row: (str(row["doc_id"]), row["text"])):
        text = row["text"]
        spans = base_spans(text, [m.span() for m in CANDIDATE.finditer(text)])
        values = {text[a:b] for kind, a, b in spans if kind != "assign"}
        values |= {m[2] for m in ASSIGN.finditer(text) if len(m[2]) >= 8}
        random_strings += values
        identifiers += [word for word in pattern.findall(text) if not any(word in v or v in word for v in values)]
    return random_strings, identifiers


def find_secrets(text: str, model: RandomnessModel, threshold: float) -> tuple[list[Span], list[Span]]:
    """Spans of the fixed patterns, and spans of other strings that look random; both in order."""
    candidates = [m.span() for m in CANDIDATE.finditer(text)]
    in_order = lambda span: (span[1], KINDS.index(span[0]))
    base = sorted(base_spans(text, candidates), key=in_order)
    more = [("random", a, b) for a, b in candidates
            if all(b <= start or end <= a for _, start, end in base) and model.score(text[a:b]) > threshold]
    return base, more


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def secret_spans(text: Column, model: RandomnessModel, threshold: float) -> Column:
    @F.pandas_udf("n_assign long, n_access long, n_hex long, n_random long, base_sha256 string, spans string")
    def scan(texts):
        import pandas as pd

        rows = []
        for text in texts:
            base, more = find_secrets(text or "", model, threshold)
            counts = [sum(span[0] == kind for span in base) for kind in KINDS[:3]]
            everything = sorted(base + more, key=lambda span: (span[1], KINDS.index(span[0])))
            rows.append((*counts, len(more), hashlib.sha256(written(base).encode()).hexdigest(), written(everything)))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "n_random", "base_sha256", "spans"])

    return scan(text)


def scan_secrets(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """doc_id and the secrets of each text.

    spans lists all as kind:start:end (characters, end exclusive) by start, then
    kind (assign, access, hex, random), joined by commas; n_<kind> counts them;
    base_sha256 digests the list without the random ones. Null and empty texts
    have none. Other columns are left out.
    """
    model = RandomnessModel(*labelled_samples(docs))
    ship_package(docs.sparkSession)
    found = docs.select("doc_id", secret_spans(F.col("text"), model, threshold).alias("found"))
    return found.select("doc_id", "found.*")


def scan_secrets_at(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document of a folder."""
    return scan_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
