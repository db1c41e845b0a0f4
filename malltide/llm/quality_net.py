"""Rate text quality with a small convolutional network over bytes, in numpy.

A filter looks at four neighbouring bytes. Each text is covered by overlapping
chunks; a filter's largest response within a chunk counts, a chunk's responses
are weighed into a logit, and the mean over all chunks gives one probability.
As inputs are bytes, a filter's response is the sum of two looked-up rows, one
for each pair of bytes, so whole texts are rated at little cost.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from malltide.llm.common import hashed_share
from malltide.session import ship_package
from malltide.sources.tables import read_table

WIDTH, FILTERS, BLOCK = 4, 16, 128
CHUNK = 2 * BLOCK
BLOCKS_AT_ONCE = 2048


@dataclass(frozen=True)
class ByteNet:
    """Filters (position, byte, filter), their weights in the logit and its bias."""

    filters: np.ndarray
    weights: np.ndarray
    bias: float

    def pair_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Responses to bytes 0 and 1, and to bytes 2 and 3, by pair of bytes."""
        f = self.filters
        return tuple((f[i][:, None, :] + f[i + 1][None, :, :]).reshape(65536, -1) for i in (0, 2))

    def scores(self, data: np.ndarray, offsets: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Probability for each text ``data[offsets[i]:offsets[i + 1]]``; 0 for empty ones."""
        sizes = np.diff(offsets)
        n_blocks = -(-sizes // BLOCK)
        first = np.concatenate([[0], np.cumsum(n_blocks)])
        total = int(first[-1])
        result = np.zeros(len(sizes))
        if not total:
            return result
        owner = np.repeat(np.arange(len(sizes)), n_blocks)
        begin = offsets[owner] + (np.arange(total) - first[owner]) * BLOCK
        end = np.minimum(begin + BLOCK, offsets[owner + 1])
        peaks = np.zeros((total, self.filters.shape[2]), dtype=np.float32)
        data = np.concatenate([data, np.zeros(WIDTH, dtype=np.uint8)])
        text_ends = offsets[1:][sizes > 0]
        for a in range(0, total, BLOCKS_AT_ONCE):
            z = min(total, a + BLOCKS_AT_ONCE)
            low, high = int(begin[a]), int(end[z - 1])
            pairs = data[low:high + WIDTH - 2].astype(np.intp) * 256 + data[low + 1:high + WIDTH - 1]
            response = tables[0][pairs[:high - low]]
            response += tables[1][pairs[2:high - low + 2]]
            # A filter must not look past its text's end.
            ends = text_ends[np.searchsorted(text_ends, low, "right"):np.searchsorted(text_ends, high + WIDTH, "right")]
            past = (ends[:, None] - np.arange(1, WIDTH)[None, :]).ravel() - low
            response[past[(past >= 0) & (past < high - low)]] = 0
            peaks[a:z] = np.maximum.reduceat(response, begin[a:z] - low, axis=0)
        np.maximum(peaks, 0, out=peaks)
        # A chunk is a block and the next one of the same text; a lone block is a chunk.
        follows = np.flatnonzero(owner[1:] == owner[:-1])
        chunk = peaks.copy()
        chunk[follows] = np.maximum(peaks[follows], peaks[follows + 1])
        last_of_many = first[1:][n_blocks > 1] - 1
        logits = chunk @ self.weights + self.bias
        logits[last_of_many] = 0
        some = sizes > 0
        sums = np.add.reduceat(logits, first[:-1][some])
        mean = sums / np.maximum(1, n_blocks[some] - 1)
        result[some] = 1 / (1 + np.exp(-np.clip(mean, -30, 30)))
        return result


def train(texts: list[bytes], labels: list[int], good: float = 0.5, epochs: int = 12, seed: int = 5) -> ByteNet:
    """Fit a network on chunks spread over each text, by gradient descent (Adam).

    Both labels weigh the same while fitting; the bias is then set for the share of
    good texts ``good``. Without both labels, every text gets 1/2.
    """
    rng = np.random.default_rng(seed)
    filters = rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32)
    weights = rng.normal(0, 0.3, FILTERS).astype(np.float32)
    bias = np.zeros(1, dtype=np.float32)
    if len(set(labels)) < 2:
        return ByteNet(filters, np.zeros(FILTERS, dtype=np.float32), 0.0)
    rows, targets = [], []
    for text, label in zip(texts, labels, strict=True):
        places = np.unique(np.linspace(0, max(0, len(text) - CHUNK), 6).astype(int))
        for at in places:
            rows.append(np.frombuffer(text[at:at + CHUNK].ljust(CHUNK, b"\0"), dtype=np.uint8))
            targets.append(label)
    chunks, y = np.stack(rows), np.array(targets, dtype=np.float32)
    lengths = np.array([CHUNK - len(bytes(r)) + len(bytes(r).rstrip(b"\0")) for r in chunks])
    balance = np.where(y == 1, 0.5 / max(1e-9, y.mean()), 0.5 / max(1e-9, 1 - y.mean())).astype(np.float32)
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in (filters, weights, bias)]
    step, span = 0, CHUNK - WIDTH + 1
    for _ in range(epochs):
        order = rng.permutation(len(chunks))
        for k in range(0, len(order), 128):
            pick = order[k:k + 128]
            x, n = chunks[pick], len(pick)
            response = sum(filters[i][x[:, i:i + span]] for i in range(WIDTH))
            response[np.arange(span)[None, :] > (lengths[pick] - WIDTH)[:, None]] = 0
            at = response.argmax(axis=1)
            peak = np.maximum(0, np.take_along_axis(response, at[:, None, :], 1)[:, 0])
            p = 1 / (1 + np.exp(-(peak @ weights + bias[0])))
            error = (p - y[pick]) * balance[pick] / n
            back = error[:, None] * weights[None, :] * (peak > 0)
            grads = [np.zeros_like(filters), peak.T @ error + 1e-4 * weights, np.array([error.sum()], dtype=np.float32)]
            for i in range(WIDTH):
                np.add.at(grads[0][i], (x[np.arange(n)[:, None], at + i], np.arange(FILTERS)[None, :]), back)
            step += 1
            for value, grad, (mean, square) in zip((filters, weights, bias), grads, state, strict=True):
                mean += 0.1 * (grad - mean)
                square += 0.01 * (grad * grad - square)
                value -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return ByteNet(filters, weights, float(bias[0]) + math.log(good / (1 - good)))


def train_on(docs: DataFrame, labels: DataFrame, per_label: int = 700, seed: int = 5) -> ByteNet:
    """Train on about ``per_label`` texts of each label: a bounded sample, fetched to the driver.

    ``labels`` has doc_id and quality (1 good, 0 bad; others are left out).
    """
    known = labels.where(F.col("quality").isin(0, 1)).select(F.col("doc_id").alias("labelled"), "quality")
    counts = {row["quality"]: row["count"] for row in known.groupBy("quality").count().collect()}
    share = F.lit(0.0)
    for label, n in counts.items():
        share = F.when(F.col("quality") == label, per_label / n).otherwise(share)
    chosen = known.where(hashed_share("labelled", seed=seed) < share)
    rows = (docs.select("doc_id", "text").where(F.length("text") > 0)
            .join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
            .select("doc_id", "text", "quality").collect())
    rows.sort(key=lambda row: (row["doc_id"], row["quality"], row["text"]))
    good = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    return train([row["text"].encode() for row in rows], [row["quality"] for row in rows], good, seed=seed)


def text_score(net: ByteNet, text: Column) -> Column:
    """Probability that a text is good; 0 for null and empty ones."""

    @F.arrow_udf("double")
    def score(texts):
        import pyarrow as pa

        texts = texts.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
        if not hasattr(net, "_tables"):
            object.__setattr__(net, "_tables", net.pair_tables())
        return pa.array(net.scores(data[offsets[0]:offsets[-1]], offsets - offsets[0], net._tables))

    return score(text)


def rate_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` with score (0 to 1) and predicted (1 from ``threshold``), learnt from ``labels``.

    Only the text is rated. Null and empty texts get 0. Both new columns replace namesakes.
    """
    net = train_on(docs, labels)
    ship_package(docs.sparkSession)
    kept = [name for name in docs.columns if name not in ("score", "predicted")]
    return (docs.select(*kept, text_score(net, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def id_remainder(of: int) -> Column:
    """A document's fold: CRC-32 of its id as text, modulo ``of``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % of, F.lit(0))


def rate_quality_at(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document; labels of fold 2 of 4 are held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(id_remainder(4) != 2)
    return rate_quality(docs, labels).select("doc_id", (id_remainder(4) == 2).alias("held_out"), "score", "predicted")
