"""Landed web-service responses: de-duplication and first-decisive-attempt selection.

Responses are landed before use (key, attempt, status, body), so task retries
never call a service twice and every decision can be recomputed from the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESPONSE_COLUMNS = [
    "service", "endpoint", "request_key", "attempt", "page_offset", "http_status", "body",
    "request_params", "requested_at",
]


def answers_of(api: DataFrame, service: str) -> DataFrame:
    """Responses of one service, with ``response``: a digest that equal responses share.

    A response can land twice, with another ``request_id``. Jobs that count responses
    read the fields that they need first and then drop repeats by this digest, so that
    bodies are neither compared nor sent between executors. Jobs that take the latest
    value per key need not drop anything.
    """
    return api.where(F.col("service") == service).withColumn(
        "response", F.sha2(F.to_json(F.struct(*RESPONSE_COLUMNS)), 256))


def attempt_order() -> Column:
    """Total order of a key's attempts: attempt number, then landing time, then id."""
    return F.struct(F.col("attempt"), F.col("requested_at"), F.col("request_id"))


def first_decisive(rows: DataFrame, key: str, kinds: dict[str, str], max_throttled: int,
                   value: Column) -> DataFrame:
    """Per key, ``value`` of the first unthrottled response of each kind of request.

    ``kinds`` maps an output column to an ``endpoint`` value, in the order the
    requests are made within one attempt. A key's responses are walked in
    order (attempt, request kind, landing time); the first response of a kind
    that was not throttled (HTTP 429) decides that kind, unless
    ``max_throttled`` throttled responses of any kind came before it. A kind
    without a deciding response is null. One window per key keeps running
    counts over the ordered responses (it streams, never gathering a key's
    rows), and the aggregate that follows reuses its partitioning.
    """
    from pyspark.sql import Window

    rank = F.lit(None).cast("int")
    for i, endpoint in enumerate(reversed(list(kinds.values()))):
        rank = F.when(F.col("endpoint") == endpoint, len(kinds) - 1 - i).otherwise(rank)
    ordered = rows.withColumn("_kind", rank).where(F.col("_kind").isNotNull())
    w = Window.partitionBy(key).orderBy("attempt", "_kind", "requested_at", "request_id") \
        .rowsBetween(Window.unboundedPreceding, -1)
    throttled = F.coalesce(F.col("http_status") == 429, F.lit(False))
    before_429 = F.coalesce(F.sum(F.when(throttled, 1)).over(w), F.lit(0))
    cols, aggs = [], []
    for out, endpoint in kinds.items():
        mine = F.col("endpoint") == endpoint
        before_ok = F.coalesce(F.sum(F.when(mine & ~throttled, 1)).over(w), F.lit(0))
        decides = mine & ~throttled & (before_ok == 0) & (before_429 < max_throttled)
        cols.append(decides.alias(f"_d_{out}"))
        aggs.append(F.max(F.when(F.col(f"_d_{out}"), F.col("_value"))).alias(out))
    flagged = ordered.select(key, value.alias("_value"), *cols)
    return flagged.groupBy(key).agg(*aggs)
