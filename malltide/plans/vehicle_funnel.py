"""Where licence plates get lost on the way from a parking read to a priced vehicle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from malltide.functions.plates import queue_key, usable_queue_key
from malltide.plans import plates as pl
from malltide.plans import vehicles as vh
from malltide.session import checkpointed
from malltide.sources.tables import Tables


def plate_stages(queue: DataFrame, details: DataFrame, priced: DataFrame) -> DataFrame:
    """(ds_placa, etapa, motivo): how far each plate known to the queue or the later jobs has come.

    ``queue`` is the queue after enrichment, ``details`` the vehicles found and
    ``priced`` the vehicle fact. The last stage that a plate reached counts.
    """
    marks = (queue.select("ds_placa", "ds_status", "ds_motivo_erro", F.lit(0).alias("reached"))
             .unionByName(details.select("ds_placa", F.lit(1).alias("reached")), allowMissingColumns=True)
             .unionByName(priced.select("ds_placa", F.lit(2).alias("reached")), allowMissingColumns=True))
    plates = marks.groupBy("ds_placa").agg(
        F.max("reached").alias("reached"), F.max("ds_status").alias("status"), F.max("ds_motivo_erro").alias("reason"))
    stage = (F.when(F.col("reached") == 2, "priced").when(F.col("reached") == 1, "detailed")
             .when(F.col("status") == "S", "looked_up").when(F.col("status") == "I", "invalid").otherwise("pending"))
    return plates.select("ds_placa", stage.alias("etapa"), F.when(stage == "invalid", F.col("reason")).alias("motivo"))


def vehicle_chain_funnel(reads: DataFrame, stages: DataFrame) -> DataFrame:
    """Plates per mall, stage and reason, with their share of the mall's plates.

    A plate counts once in each mall that read it, and once in the rows without a
    mall, which cover all of them.
    """
    everywhere = F.lit(None).cast("string")
    seen = (reads.select(F.explode(F.array("id_shopping", everywhere)).alias("id_shopping"), queue_key(F.col("placa")).alias("ds_placa"))
            .where(usable_queue_key(F.col("ds_placa"), pl.MAX_QUEUE_KEY)).distinct())
    counts = (seen.join(stages, "ds_placa", "left")
              .groupBy("id_shopping", F.coalesce("etapa", F.lit("new")).alias("etapa"), "motivo").agg(F.count(F.lit(1)).alias("n_placas")))
    return counts.withColumn("parcela", F.col("n_placas") / F.sum("n_placas").over(Window.partitionBy("id_shopping")))


def vehicle_chain_funnel_at(spark: SparkSession, root: str) -> DataFrame:
    """Run the chain over a folder's tables and count where its plates end."""
    t = Tables(spark, root)
    details = checkpointed(pl.vehicle_detail_rows(t.api_responses))
    prices = vh.vehicle_pricing(vh.vehicle_consolidation(details), t.vehicle_catalog)
    queue = pl.plate_enrichment(t.plate_queue.select(*pl.QUEUE_COLUMNS), t.api_responses)
    return vehicle_chain_funnel(t.plate_reads, plate_stages(queue, details, vh.vehicle_fact(details, prices)))
