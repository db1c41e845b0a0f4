"""Tell a text's language by compression.

Each language has a dictionary of sample text. A text is compressed with every
dictionary; the smallest result names its language, since repeated letter
sequences are cheap. When the best two results are close, the guess is marked
as rejected.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from malltide.llm.common import hashed_share
from malltide.llm.quality_net import id_remainder
from malltide.session import ship_package
from malltide.sources.tables import read_table

UNKNOWN = "und"
DICTIONARY_BYTES = 64 * 1024
LEVEL = 6
#: Bytes that make a result half as likely as one that is so much smaller.
HALVING_BYTES = 3.0


def collect_dictionaries(docs: DataFrame, per_language: int = 150, seed: int = 3) -> dict[str, bytes]:
    """A raw dictionary for each value of lang, from about ``per_language`` texts each.

    A bounded sample, fetched to the driver. Each text gives an equal part at
    most, so that a few long ones do not fill the dictionary.
    """
    known = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select("doc_id", "lang", "text")
    counts = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    if not counts:
        return {}
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n)])
    part = DICTIONARY_BYTES // min(per_language, 100)
    rows = (known.where(hashed_share("doc_id", seed=seed) < shares[F.col("lang")])
            .select("lang", "doc_id", F.substr("text", F.greatest(F.lit(1), F.length("text") - 2 * part), F.lit(2 * part))
                    .alias("text")).collect())
    parts: dict[str, list[bytes]] = {}
    for row in sorted(rows, key=lambda row: (row["lang"], row["doc_id"], row["text"])):
        parts.setdefault(row["lang"], []).append(row["text"].lower().encode()[:part])
    return {lang: b"\n".join(texts)[-DICTIONARY_BYTES:] for lang, texts in sorted(parts.items())}


def guess(dictionaries: Mapping[str, bytes], text: Column, margin: float) -> Column:
    """(lang_pred, score, rejected) of a text."""

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def classify(texts):
        import pandas as pd
        import zstandard as zstd

        names = list(dictionaries)
        packers = []
        for name in names:
            known = zstd.ZstdCompressionDict(dictionaries[name], dict_type=zstd.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            packers.append(zstd.ZstdCompressor(dict_data=known, write_content_size=False))
        rows = []
        for text in texts:
            if not text or not names or not any(map(str.isalpha, text)):
                rows.append((UNKNOWN, 0.0, True))
                continue
            data = text.lower().encode()
            sizes = [len(packer.compress(data)) for packer in packers]
            best = min(sizes)
            likely = 1 / sum(2 ** max(-1000.0, (best - size) / HALVING_BYTES) for size in sizes)
            rows.append((names[sizes.index(best)], likely, likely < margin))
        return pd.DataFrame(rows, columns=["lang_pred", "score", "rejected"])

    return classify(text)


def identify_language(docs: DataFrame, dictionaries: Mapping[str, bytes], margin: float = 0.6) -> DataFrame:
    """``docs`` with lang_pred, score (0 to 1) and rejected; they replace columns of the same name.

    Null texts and texts without a letter get ``und`` and 0. A guess with a
    score under ``margin`` is marked as rejected, but still given.
    """
    ship_package(docs.sparkSession)
    added = ("lang_pred", "score", "rejected")
    kept = [name for name in docs.columns if name not in added]
    guessed = docs.select(*kept, guess(dictionaries, F.col("text"), margin).alias("_language_guess"))
    return guessed.select(*kept, *[F.col("_language_guess")[name].alias(name) for name in added])


def identify_language_at(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; documents of fold 0 of 5 are held out."""
    docs = read_table(spark, folder, "documents")
    dictionaries = collect_dictionaries(docs.where(id_remainder(5) != 0).select("doc_id", "lang", "text"))
    guessed = identify_language(docs.select("doc_id", "text"), dictionaries)
    return guessed.select("doc_id", (id_remainder(5) == 0).alias("held_out"), "lang_pred", "score", "rejected")
