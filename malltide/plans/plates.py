"""Licence-plate intake and enrichment queue.

Parking sources feed plates into a keyed status queue (``N`` new, ``P`` in
progress, ``S`` done, ``E`` retry, ``I`` invalid). A lookup job claims a
priority batch, classifies the landed lookup responses and settles each plate.
Every stage is a pure function from (queue, responses) to a new queue, so a
stage can be replayed, and the job layer writes results before statuses.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from malltide.functions.periods import wall_time

from malltide.session import checkpointed

from malltide.functions.plates import queue_key, usable_queue_key, valid_plate, display_plate
from malltide.functions.values import clean_year, json_text, json_type
from malltide.operators.responses import answers_of, first_decisive

QUEUE_COLUMNS = ["ds_placa", "ds_status", "ds_motivo_erro", "nr_tentativas", "dt_coleta",
                 "dt_insercao"]
QUEUE_SCHEMA = ("ds_placa string, ds_status string, ds_motivo_erro string, nr_tentativas int, "
                "dt_coleta timestamp_ntz, dt_insercao timestamp_ntz")

DEFAULT_INTAKE_AT = datetime(2025, 6, 15, 1, 0, 0)
DEFAULT_LOOKUP_AT = datetime(2025, 6, 15, 10, 0, 0)
MAX_QUEUE_KEY = 10
MAX_ATTEMPTS = 5

# Statuses a lookup batch may claim, in priority order.
CLAIMABLE = ("P", "E", "N")


def _ts(value: datetime) -> Column:
    return wall_time(value)


# ---------------------------------------------------------------- validation


def validate_plate_reads(reads: DataFrame) -> DataFrame:
    """Every raw read with its compact, validated and display forms."""
    compact = F.upper(F.translate(F.col("placa"), "- ", ""))
    valid = valid_plate(F.col("placa"))
    return reads.select(
        "id_leitura",
        compact.alias("placa_limpa"),
        valid.alias("placa_valida"),
        display_plate(valid).alias("placa_formatada"),
    )


def approx_distinct_plates(reads: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct valid plates per mall and local day (HyperLogLog++).

    ``rsd`` 0.01 keeps the estimate well inside a 5% error bound while each
    group's sketch stays a few kilobytes, so the aggregate is combined map-side
    and never gathers a group's plates in one place.
    """
    valid = valid_plate(F.col("placa"))
    return (
        reads.where(F.col("id_shopping").isNotNull() & F.col("dt_leitura").isNotNull())
        .select("id_shopping", F.to_date("dt_leitura").alias("dia"), valid.alias("p"))
        .where(F.col("p").isNotNull())
        .groupBy("id_shopping", "dia")
        .agg(
            F.count(F.lit(1)).alias("n_reads"),
            F.approx_count_distinct("p", rsd).alias("approx_plates"),
        )
    )


# ---------------------------------------------------------------- intake


def intake_candidates(reads: DataFrame, max_len: int = MAX_QUEUE_KEY) -> DataFrame:
    """Cleaned queue keys per read, with a flag for keys too long to queue."""
    key = queue_key(F.col("placa"))
    return reads.select("ds_origem", key.alias("ds_placa")).where(
        usable_queue_key(F.col("ds_placa"), max_len=1 << 30)
    ).withColumn("_too_long", F.length("ds_placa") > max_len)


def plate_intake(reads: DataFrame, queue: DataFrame, as_of: datetime = DEFAULT_INTAKE_AT,
                 max_len: int = MAX_QUEUE_KEY) -> DataFrame:
    """New queue rows for cleaned plates never queued before."""
    cand = (
        intake_candidates(reads, max_len)
        .where(~F.col("_too_long"))
        .select("ds_placa")
        .distinct()
    )
    known = queue.select("ds_placa")
    return cand.join(known, "ds_placa", "left_anti").select(
        "ds_placa",
        F.lit("N").alias("ds_status"),
        F.lit(None).cast("string").alias("ds_motivo_erro"),
        F.lit(0).alias("nr_tentativas"),
        F.lit(None).cast("timestamp_ntz").alias("dt_coleta"),
        _ts(as_of).alias("dt_insercao"),
    )


def intake_quarantine(reads: DataFrame, max_len: int = MAX_QUEUE_KEY) -> DataFrame:
    """Cleaned plates longer than the queue key allows, set aside instead of failing."""
    return (
        intake_candidates(reads, max_len)
        .where(F.col("_too_long"))
        .groupBy("ds_origem", "ds_placa")
        .agg(F.count(F.lit(1)).alias("n_reads"))
    )


def plate_source_summary(reads: DataFrame, queue: DataFrame, max_len: int = MAX_QUEUE_KEY):
    """Per parking source, plus an all-sources row: reads, kept, distinct, new."""
    key = queue_key(F.col("placa"))
    kept = usable_queue_key(key, max_len)
    counts = (
        reads.select("ds_origem", kept.alias("_kept"))
        .rollup("ds_origem")
        .agg(
            F.count(F.lit(1)).alias("n_reads"),
            F.count(F.when(F.col("_kept"), 1)).alias("n_kept"),
        )
    )
    plates = reads.select("ds_origem", key.alias("ds_placa")).where(kept).distinct()
    known = queue.select("ds_placa").distinct().withColumn("_known", F.lit(True))
    flagged = plates.join(known, "ds_placa", "left")
    distinct_counts = flagged.rollup("ds_origem").agg(
        F.countDistinct("ds_placa").alias("n_plates"),
        F.countDistinct(F.when(F.col("_known").isNull(), F.col("ds_placa"))).alias("n_new"),
    )
    joined = counts.alias("c").join(
        distinct_counts.alias("d"), F.col("c.ds_origem").eqNullSafe(F.col("d.ds_origem")), "left"
    )
    n_plates = F.coalesce(F.col("d.n_plates"), F.lit(0))
    n_new = F.coalesce(F.col("d.n_new"), F.lit(0))
    return joined.select(
        F.col("c.ds_origem").alias("ds_origem"),
        "n_reads",
        "n_kept",
        n_plates.alias("n_plates"),
        n_new.alias("n_new"),
        F.when(n_plates > 0, 100.0 * n_new / n_plates).alias("pct_new"),
    )


# ---------------------------------------------------------------- lookup outcomes


def _post_decision(status: Column, body: Column) -> tuple[Column, Column]:
    doc = F.try_parse_json(body)
    has_id = F.coalesce(
        (json_type(doc, "$.status") == "BOOLEAN")
        & F.try_variant_get(doc, "$.status", "boolean")
        & (json_text(doc, "$.id") != ""),
        F.lit(False),
    )
    outcome = (
        F.when(status == 400, F.lit("I")).when(status == 403, F.lit("I"))
        .when(status == 404, F.lit("I")).when(status >= 500, F.lit("I"))
        .when((status == 200) & has_id, F.lit("continue"))
        .when(status == 200, F.lit("I"))
        .otherwise(F.lit("E"))
    )
    reason = (
        F.when(status == 400, F.lit("400_INVALID_DATA"))
        .when(status == 403, F.lit("403_FORBIDDEN"))
        .when(status == 404, F.lit("404_NOT_FOUND"))
        .when(status >= 500, F.concat(status.cast("string"), F.lit("_SERVER_ERROR")))
        .when((status == 200) & ~has_id, F.lit("NO_ID_RETURNED"))
    )
    return outcome, reason


def _get_decision(status: Column, body: Column) -> tuple[Column, Column]:
    doc = F.try_parse_json(body)
    status_true = F.coalesce(
        (json_type(doc, "$.status") == "BOOLEAN") & F.try_variant_get(doc, "$.status", "boolean"),
        F.lit(False))
    data_type = json_type(doc, "$.data")
    has_data = F.coalesce(data_type.startswith("OBJECT") & (data_type != "OBJECT<>"), F.lit(False))
    found = F.coalesce(
        (json_type(doc, "$.data.encontrado") == "BOOLEAN")
        & F.try_variant_get(doc, "$.data.encontrado", "boolean"),
        F.lit(False))
    outcome = (
        F.when(status >= 500, F.lit("I"))
        .when((status == 200) & status_true & has_data & found, F.lit("S"))
        .when(status == 200, F.lit("I"))
        .otherwise(F.lit("E"))
    )
    reason = (
        F.when(status >= 500, F.concat(F.lit("GET_"), status.cast("string"), F.lit("_SERVER_ERROR")))
        .when((status == 200) & ~(status_true & has_data), F.lit("EMPTY_DATA"))
        .when((status == 200) & ~found, F.lit("NOT_FOUND_IN_DATABASE"))
    )
    return outcome, reason


def lookup_answers(api: DataFrame) -> DataFrame:
    """Lookup responses, each once, with what they decide and tell about the vehicle instead of their body."""
    doc = F.try_parse_json("body")
    posted = F.col("endpoint") == "plate_post"
    (post_outcome, post_reason), (get_outcome, get_reason) = (
        decision(F.col("http_status"), F.col("body")) for decision in (_post_decision, _get_decision))
    colour = F.upper(json_text(doc, "$.data.cor"))
    answer = F.struct(
        F.when(posted, post_outcome).otherwise(get_outcome).alias("outcome"),
        F.when(posted, post_reason).otherwise(get_reason).alias("reason"),
        json_text(doc, "$.data.marca").alias("ds_marca"),
        json_text(doc, "$.data.modelo").alias("ds_modelo"),
        clean_year(doc, "$.data.anoFabricacao").alias("nr_ano_fabricacao"),
        clean_year(doc, "$.data.anoModelo").alias("nr_ano_modelo"),
        F.when(colour != "", colour).alias("ds_cor"),
        F.col("requested_at").alias("dt_coleta_api"),
    )
    # Spread by plate once: dropping repeats and walking a plate's attempts both use it.
    return (answers_of(api, "plates")
            .select("request_key", "response", "endpoint", "attempt", "http_status", "requested_at", "request_id", answer.alias("answer"))
            .repartition("request_key").dropDuplicates(["request_key", "response"]))


def plate_lookups(api: DataFrame) -> DataFrame:
    """Per plate key: the deciding POST and GET answers (struct columns, may be null)."""
    return first_decisive(lookup_answers(api), "request_key", {"post": "plate_post", "get": "plate_get"},
                          MAX_ATTEMPTS, F.col("answer")).withColumnRenamed("request_key", "ds_placa")


def classify_lookups(lookups: DataFrame) -> DataFrame:
    """Status (S, I, E) and reason per plate from its deciding answers."""
    post_outcome, post_reason = F.col("post.outcome"), F.col("post.reason")
    get_outcome, get_reason = F.col("get.outcome"), F.col("get.reason")
    bad_format = valid_plate(F.col("ds_placa")).isNull()
    status = (
        F.when(bad_format, F.lit("I"))
        .when(F.col("post").isNull(), F.lit("E"))
        .when(post_outcome != "continue", post_outcome)
        .when(F.col("get").isNull(), F.lit("E"))
        .otherwise(get_outcome)
    )
    reason = (
        F.when(bad_format, F.lit("INVALID_PLATE_FORMAT"))
        .when(F.col("post").isNull(), F.lit(None))
        .when(post_outcome == "I", post_reason)
        .when(post_outcome != "continue", F.lit(None))
        .when(F.col("get").isNull(), F.lit(None))
        .when(get_outcome == "I", get_reason)
    )
    return lookups.select("ds_placa", status.alias("ds_status"),
                          reason.cast("string").alias("ds_motivo_erro"), "get")


def plate_lookup_outcomes(api: DataFrame) -> DataFrame:
    """Classify every plate key's landed lookup responses into S, I (with reason) or E."""
    return classify_lookups(plate_lookups(api)).drop("get")


def vehicle_detail_rows(api: DataFrame) -> DataFrame:
    """Make, model, years and colour of every plate whose lookup succeeded."""
    ok = classify_lookups(plate_lookups(api)).where(F.col("ds_status") == "S")
    return ok.select("ds_placa", *[f"get.{name}" for name in (
        "ds_marca", "ds_modelo", "nr_ano_fabricacao", "nr_ano_modelo", "ds_cor", "dt_coleta_api")])


def enrichment_outcome_counts(api: DataFrame) -> DataFrame:
    """Plates per (status, reason) after classification."""
    return plate_lookup_outcomes(api).groupBy("ds_status", "ds_motivo_erro").agg(
        F.count(F.lit(1)).alias("n_plates")
    )


# ---------------------------------------------------------------- queue transitions


def _status_rank(status: Column) -> Column:
    return F.when(status == "P", 0).when(status == "E", 1).when(status == "N", 2)


def priority_batch(queue: DataFrame, n: int = 10) -> DataFrame:
    """Next ``n`` plates to look up: P first, then E, then N; newest insert first.

    Planned as a top-k (TakeOrderedAndProject): each partition keeps only its
    best ``n`` rows before the final merge.
    """
    return (
        queue.where(F.col("ds_status").isin(*CLAIMABLE))
        .orderBy(_status_rank(F.col("ds_status")), F.col("dt_insercao").desc_nulls_last(),
                 F.col("ds_placa").asc())
        .limit(n)
        .select(*QUEUE_COLUMNS)
    )


def claim(queue: DataFrame, claimed: DataFrame, as_of: datetime) -> DataFrame:
    """Mark the plates in ``claimed`` (one column, ds_placa) in progress.

    Claimed rows get status P, one more attempt and collection time ``as_of``.
    """
    marks = claimed.select("ds_placa").distinct().withColumn("_claimed", F.lit(True))
    joined = queue.join(marks, "ds_placa", "left")
    hit = F.coalesce(F.col("_claimed"), F.lit(False))
    return joined.select(
        "ds_placa",
        F.when(hit, F.lit("P")).otherwise(F.col("ds_status")).alias("ds_status"),
        "ds_motivo_erro",
        F.when(hit, F.col("nr_tentativas") + 1).otherwise(F.col("nr_tentativas"))
        .cast("int").alias("nr_tentativas"),
        F.when(hit, _ts(as_of)).otherwise(F.col("dt_coleta")).alias("dt_coleta"),
        "dt_insercao",
    )


def claim_batch(queue: DataFrame, n: int = 10, as_of: datetime = DEFAULT_LOOKUP_AT) -> DataFrame:
    """The whole queue with the priority batch of ``n`` plates claimed."""
    # The batch holds at most n rows: broadcasting it is bounded by the parameter.
    return claim(queue, F.broadcast(priority_batch(queue, n).select("ds_placa")), as_of)


def one_outcome_per_plate(outcomes: DataFrame) -> DataFrame:
    """Reduce outcomes to one per plate: E wins over I, I over S."""
    rank = F.when(F.col("ds_status") == "E", 3).when(F.col("ds_status") == "I", 2) \
        .when(F.col("ds_status") == "S", 1).otherwise(0)
    # max over (rank, status, reason) is deterministic even for equal ranks.
    return outcomes.groupBy("ds_placa").agg(
        F.max(F.struct(rank.alias("rank"), F.col("ds_status").alias("status"),
                       F.col("ds_motivo_erro").alias("reason"))).alias("_outcome")
    )


def settle(queue: DataFrame, outcomes: DataFrame, only_status: str | None = "P") -> DataFrame:
    """Apply outcomes to queue rows (by default only rows in progress)."""
    joined = queue.join(one_outcome_per_plate(outcomes), "ds_placa", "left")
    applies = F.col("_outcome").isNotNull()
    if only_status is not None:
        applies = applies & (F.col("ds_status") == only_status)
    new_status = F.col("_outcome.status")
    return joined.select(
        "ds_placa",
        F.when(applies, new_status).otherwise(F.col("ds_status")).alias("ds_status"),
        F.when(applies & (new_status == "I"), F.col("_outcome.reason"))
        .otherwise(F.col("ds_motivo_erro")).alias("ds_motivo_erro"),
        "nr_tentativas",
        "dt_coleta",
        "dt_insercao",
    )


def settle_batch(queue: DataFrame, api: DataFrame) -> DataFrame:
    """Apply landed lookup outcomes to the plates in progress."""
    return settle(queue, plate_lookup_outcomes(api))


def plate_enrichment(queue: DataFrame, api: DataFrame,
                     as_of: datetime = DEFAULT_LOOKUP_AT) -> DataFrame:
    """Claim every pending plate that has landed responses and settle it in one step."""
    outcomes = plate_lookup_outcomes(api)
    answered = api.where("service = 'plates'").select(F.col("request_key").alias("ds_placa")).distinct()
    claimed = queue.where(F.col("ds_status").isin(*CLAIMABLE)).select("ds_placa") \
        .join(answered, "ds_placa", "left_semi")
    # After the claim every claimed plate is P and has an outcome; rows left in
    # P without any response have no outcome and stay as they are.
    return settle(claim(queue, claimed, as_of), outcomes)


def plate_queue_rounds(queue: DataFrame, api: DataFrame, k: int = 30, n: int = 10,
                       t0: datetime = DEFAULT_LOOKUP_AT, checkpoint_every: int = 1) -> DataFrame:
    """Replay k claim-and-settle rounds, every three minutes from ``t0``.

    Round 1 runs on the whole queue: its settle step also moves every plate
    already in progress that has an outcome. After it, no plate in progress
    has an outcome, so later rounds change claimed plates only, and a claimed
    plate never drops in priority. A plate claimed in round r then had fewer
    than n unclaimed plates ahead of it, so rounds 2..k can only claim plates
    among the first ``(k - 1) * n`` of the queue's priority order after round
    1. Those rounds run on that bounded subset and are merged back in one
    pass, so the full queue is read a fixed number of times however many
    rounds are replayed. Lineage is cut with ``checkpoint()`` (the session's
    shared checkpoint folder).
    """
    queue = queue.select(*QUEUE_COLUMNS)
    if k <= 0:
        return queue
    outcomes = checkpointed(plate_lookup_outcomes(api))
    first = checkpointed(settle(claim_batch(queue, n, t0), outcomes))
    if k == 1:
        return first
    # At most (k - 1) * n keys: bounded by the parameters.
    reach = F.broadcast(checkpointed(priority_batch(first, (k - 1) * n).select("ds_placa")))
    state = first.join(reach, "ds_placa", "left_semi")
    near = outcomes.join(reach, "ds_placa", "left_semi")
    for r in range(2, k + 1):
        state = settle(claim_batch(state, n, t0 + timedelta(minutes=3 * (r - 1))), near)
        if r % checkpoint_every == 0 and r != k:
            state = checkpointed(state)
    return first.join(reach, "ds_placa", "left_anti").unionByName(state)


def plate_queue_health(queue: DataFrame, as_of: datetime = DEFAULT_LOOKUP_AT,
                       stuck_attempts: int = 5) -> DataFrame:
    """Queue monitoring per status: size, attempts, age of the oldest plate and
    how many plates have been tried ``stuck_attempts`` times or more.

    Retries outrank new plates and attempts are never capped, so a growing
    count of much-tried E plates is the early sign that new plates starve.
    """
    age_h = (F.unix_timestamp(F.lit(as_of).cast("timestamp")) -
             F.unix_timestamp(F.col("dt_insercao").cast("timestamp"))) / 3600.0
    return queue.groupBy("ds_status").agg(
        F.count(F.lit(1)).alias("n_plates"),
        F.max("nr_tentativas").alias("max_attempts"),
        F.avg("nr_tentativas").alias("avg_attempts"),
        F.count(F.when(F.col("nr_tentativas") >= stuck_attempts, 1)).alias("n_stuck"),
        F.min("dt_insercao").alias("oldest_insert"),
        F.max(age_h).alias("oldest_age_hours"),
    )


# ---------------------------------------------------------------- jobs over a data folder


def _tables(spark, root):
    from malltide.sources.tables import Tables

    return Tables(spark, root)


def validate_plate_reads_at(spark, root):
    return validate_plate_reads(_tables(spark, root).plate_reads)


def approx_distinct_plates_at(spark, root):
    return approx_distinct_plates(_tables(spark, root).plate_reads)


def plate_intake_rows_at(spark, root, as_of: datetime = DEFAULT_INTAKE_AT):
    t = _tables(spark, root)
    return plate_intake(t.plate_reads, t.plate_queue, as_of)


def plate_source_summary_at(spark, root):
    t = _tables(spark, root)
    return plate_source_summary(t.plate_reads, t.plate_queue)


def plate_lookup_outcomes_at(spark, root):
    return plate_lookup_outcomes(_tables(spark, root).api_responses)


def vehicle_detail_rows_at(spark, root):
    return vehicle_detail_rows(_tables(spark, root).api_responses)


def enrichment_outcome_counts_at(spark, root):
    return enrichment_outcome_counts(_tables(spark, root).api_responses)


def priority_batch_at(spark, root, n: int = 10):
    return priority_batch(_tables(spark, root).plate_queue, n)


def claim_batch_at(spark, root, n: int = 10, as_of: datetime = DEFAULT_LOOKUP_AT):
    return claim_batch(_tables(spark, root).plate_queue, n, as_of)


def settle_batch_at(spark, root):
    t = _tables(spark, root)
    return settle_batch(t.plate_queue, t.api_responses)


def plate_enrichment_rows_at(spark, root, as_of: datetime = DEFAULT_LOOKUP_AT):
    t = _tables(spark, root)
    return plate_enrichment(t.plate_queue, t.api_responses, as_of)


def plate_queue_rounds_at(spark, root, k: int = 30, n: int = 10, t0: datetime = DEFAULT_LOOKUP_AT):
    t = _tables(spark, root)
    return plate_queue_rounds(t.plate_queue, t.api_responses, k, n, t0)


def plate_queue_health_at(spark, root, as_of: datetime = DEFAULT_LOOKUP_AT):
    return plate_queue_health(_tables(spark, root).plate_queue, as_of)


# Reference SQL (DuckDB) for the queue summary at its default parameters.
PLATE_QUEUE_HEALTH_SQL = """
SELECT ds_status, count(*) AS n_plates, max(nr_tentativas) AS max_attempts,
       avg(nr_tentativas) AS avg_attempts,
       count(*) FILTER (WHERE nr_tentativas >= 5) AS n_stuck,
       min(dt_insercao) AS oldest_insert,
       max(epoch(TIMESTAMP '2025-06-15 10:00:00') - epoch(dt_insercao)) / 3600.0 AS oldest_age_hours
FROM plate_queue GROUP BY ds_status
"""


# ---------------------------------------------------------------- reference SQL (DuckDB)
# What the plate queries return at their default parameters, as plain SQL over
# the source tables; tests compare each with the matching function above.

_COMPACT = "upper(replace(replace(placa, '-', ''), ' ', ''))"
_VALID = "'^([A-Z]{3}[0-9]{4}|[A-Z]{3}[0-9][A-Z][0-9]{2})$'"
_QUEUE_KEY = "upper(trim(replace(placa, '-', '')))"

VALIDATE_PLATE_READS_SQL = f"""
SELECT id_leitura, c AS placa_limpa,
       CASE WHEN regexp_matches(c, {_VALID}) THEN c END AS placa_valida,
       CASE WHEN regexp_matches(c, {_VALID}) THEN substr(c, 1, 3) || '-' || substr(c, 4) END
         AS placa_formatada
FROM (SELECT id_leitura, {_COMPACT} AS c FROM plate_reads)
"""

PLATE_INTAKE_SQL = f"""
WITH c AS (
  SELECT DISTINCT {_QUEUE_KEY} AS p FROM plate_reads
  WHERE placa IS NOT NULL AND length({_QUEUE_KEY}) BETWEEN 7 AND 10
)
SELECT p AS ds_placa, 'N' AS ds_status, CAST(NULL AS VARCHAR) AS ds_motivo_erro,
       0 AS nr_tentativas, CAST(NULL AS TIMESTAMP) AS dt_coleta,
       TIMESTAMP '2025-06-15 01:00:00' AS dt_insercao
FROM c WHERE NOT EXISTS (SELECT 1 FROM plate_queue q WHERE q.ds_placa = c.p)
"""

PLATE_SOURCE_SUMMARY_SQL = f"""
WITH k AS (
  SELECT ds_origem, {_QUEUE_KEY} AS p,
         coalesce(length({_QUEUE_KEY}) BETWEEN 7 AND 10, false) AS kept
  FROM plate_reads
), f AS (
  SELECT k.*, kept AND NOT EXISTS (SELECT 1 FROM plate_queue q WHERE q.ds_placa = k.p) AS is_new
  FROM k
), g AS (
  SELECT ds_origem, count(*) AS n_reads, count(*) FILTER (WHERE kept) AS n_kept,
         count(DISTINCT p) FILTER (WHERE kept) AS n_plates,
         count(DISTINCT p) FILTER (WHERE is_new) AS n_new
  FROM f GROUP BY GROUPING SETS ((ds_origem), ())
)
SELECT ds_origem, n_reads, n_kept, n_plates, n_new,
       CASE WHEN n_plates > 0 THEN 100.0 * n_new / n_plates END AS pct_new
FROM g
"""

_PRIORITY = """
SELECT * FROM plate_queue WHERE ds_status IN ('P', 'E', 'N')
ORDER BY CASE ds_status WHEN 'P' THEN 0 WHEN 'E' THEN 1 ELSE 2 END,
         dt_insercao DESC NULLS LAST, ds_placa
LIMIT 10
"""

PRIORITY_BATCH_SQL = _PRIORITY

CLAIM_BATCH_SQL = f"""
WITH b AS ({_PRIORITY})
SELECT q.ds_placa,
       CASE WHEN b.ds_placa IS NOT NULL THEN 'P' ELSE q.ds_status END AS ds_status,
       q.ds_motivo_erro,
       CASE WHEN b.ds_placa IS NOT NULL THEN q.nr_tentativas + 1 ELSE q.nr_tentativas END
         AS nr_tentativas,
       CASE WHEN b.ds_placa IS NOT NULL THEN TIMESTAMP '2025-06-15 10:00:00' ELSE q.dt_coleta END
         AS dt_coleta,
       q.dt_insercao
FROM plate_queue q LEFT JOIN b ON b.ds_placa = q.ds_placa
"""
