"""Find near-equal embeddings by Euclidean hashing and exact cosines.

Normalised vectors are projected on random directions; each projection is cut
into intervals, and a few of them together name a bucket (p-stable hashing,
Datar et al., 2004). Close vectors share a bucket in at least one of several
tables almost surely. Within buckets, cosines are exact.

Equal vectors are compared once. A bucket of any size is split into slices, and
each pair of slices is compared by a task of its own; only counts and enough
links to connect its groups leave a task, never all pairs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from malltide.llm.common import pair_tiles, stored
from malltide.llm.components import connected_components
from malltide.session import ship_package
from malltide.sources.tables import read_table

TABLES, PROJECTIONS, INTERVAL = 16, 6, 1.0
SLICE = 1024


def as_matrix(vectors) -> np.ndarray:
    """Vectors of equal length as rows of norm 1, in double precision."""
    matrix = np.array([np.asarray(v, dtype=np.float64) for v in vectors])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def buckets_of(vectors, seed: int = 23) -> np.ndarray:
    """Bucket of each vector in each table."""
    sizes = np.array([len(v) for v in vectors])
    result = np.zeros((len(vectors), TABLES), dtype=np.int64)
    for size in np.unique(sizes):
        rng = np.random.default_rng([seed, int(size)])
        directions = rng.normal(size=(int(size), TABLES * PROJECTIONS))
        shifts = rng.uniform(0, INTERVAL, TABLES * PROJECTIONS)
        pick = np.flatnonzero(sizes == size)
        cells = np.floor((as_matrix([vectors[i] for i in pick]) @ directions + shifts) / INTERVAL).astype(np.int64)
        mixed = np.full((len(pick), TABLES), int(size), dtype=np.int64)
        for k in range(PROJECTIONS):
            mixed = (mixed ^ cells[:, k::PROJECTIONS]) * 6364136223846793005 + 1442695040888963407
            mixed ^= mixed >> 29
        result[pick] = mixed
    return result


def compare(rows, threshold: float):
    """Links within one bucket, or between two slices of it.

    Returns for each linked vector the number of vectors linked to it and one
    link towards the smallest of its group. A pair that shares the bucket of an
    earlier table is left to that table.
    """
    vectors, known = as_matrix(rows["embedding"]), np.stack(rows["buckets"].to_numpy())
    table, slices = int(rows["table"].iloc[0]), rows["slice"].to_numpy()
    linked = vectors @ vectors.T >= threshold
    np.fill_diagonal(linked, False)
    if len(set(slices)) > 1:
        linked &= slices[:, None] != slices[None, :]
    for earlier in range(table):
        linked &= known[:, earlier][:, None] != known[:, earlier][None, :]
    ids, copies = rows["vec_id"].to_numpy(), rows["copies"].to_numpy()
    some = np.flatnonzero(linked.any(axis=1))
    linked, ids, counts = linked[np.ix_(some, some)], ids[some], (linked @ copies)[some]
    lowest = ids.copy()
    while len(ids):
        lower = np.minimum(lowest, np.where(linked, lowest[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (lower == lowest).all():
            break
        lowest = lower
    return ids, counts, lowest


def link_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    Needs vec_id (a number), embedding and label. Vectors link if their labels
    are equal and their cosine reaches ``threshold``. n_links counts the others
    linked directly, component_id is the smallest vec_id reachable by links, and
    kept marks the vector that has it. Rows equal in all three columns are one
    vector. Null labels, null or zero vectors and such with null or non-finite
    components link with nothing. Other columns are left out.
    """
    ship_package(vectors.sparkSession)
    size = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    usable = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & (size > 0)
              & (size < float("inf")) & ~F.isnan(size))
    all_rows = vectors.select("vec_id", "label", "embedding").distinct().withColumn("usable", F.coalesce(usable, F.lit(False)))
    all_rows = stored(all_rows.withColumn("same", F.xxhash64("label", "embedding")), "vectors")
    classes = (all_rows.where("usable").groupBy("same", "label", "embedding")
               .agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")))

    @F.pandas_udf("array<long>")
    def buckets(embeddings):
        import pandas as pd

        return pd.Series(list(buckets_of(embeddings.to_numpy())))

    hashed = stored(classes.withColumn("buckets", buckets("embedding")), "hashed-vectors")
    placed = hashed.select("vec_id", F.posexplode("buckets").alias("table", "bucket"), "label").withColumn(
        "bucket", F.xxhash64("label", "table", "bucket"))
    tiles = pair_tiles(placed, "bucket", "vec_id", SLICE).select("vec_id", "table", "slice", "tile")
    work = tiles.join(hashed.select("vec_id", "embedding", "copies", "buckets"), "vec_id")
    # Small tiles share a task's call; a tile is never split.
    n_cells = max(64, -(-hashed.count() * TABLES // 4096))
    work = work.withColumn("cell", F.pmod("tile", F.lit(n_cells)))

    def link(rows):
        import pandas as pd

        found = [compare(tile, threshold) for _, tile in rows.groupby("tile") if len(tile) > 1]
        ids, counts, lowest = (np.concatenate([f[i] for f in found]) if found else [] for i in range(3))
        return pd.DataFrame({"vec_id": ids, "links": counts, "lowest": lowest}).astype("int64")

    links = stored(work.groupBy("cell").applyInPandas(link, "vec_id long, links long, lowest long"), "vector-links")
    groups = connected_components(links.select(F.col("vec_id").alias("a"), F.col("lowest").alias("b")))
    known = (hashed.select("vec_id", "same", "copies")
             .join(links.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id", "left")
             .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
             .select("same", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "vec_id").alias("component_id")))
    return (all_rows.withColumn("same", F.when(F.col("usable"), F.col("same"))).join(known, "same", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def link_vectors_at(spark: SparkSession, folder: str) -> DataFrame:
    """Near-equal vectors among all embeddings of a folder."""
    return link_vectors(read_table(spark, folder, "embeddings"))
