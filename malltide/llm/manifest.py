"""A tamper-evident manifest of a document collection: one hash tree per source.

Every document is a leaf. Leaves of a source stand in order of doc_id, and runs of
16 nodes are hashed into one until a single node is left; the sources' nodes are
put together in the same way. The root then stands for the whole collection, and
a document is proven by the hashes beside its path to the root.

Documents are numbered within their source without sorting any source in one
place, and each block of 4,096 leaves is reduced by itself. The few hashes above a
block are then sent back to it, so that one pass over the block finishes its
tree, writes the proofs and checks the documents.
"""

from __future__ import annotations

from hashlib import sha256
from itertools import chain, pairwise
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from malltide.llm.common import stored
from malltide.session import ship_package
from malltide.sources.tables import read_table

RUN = 16
BLOCK_LEVELS = 3
BLOCK = RUN**BLOCK_LEVELS
HASH_CHARS = 64
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_hash(*values: Column) -> Column:
    """SHA-256 of the values, each with its length in bytes before it; null counts as ``-``."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(field, values)), 256)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels_in_block(nodes: list[str], size: int) -> list[list[str]]:
    """The nodes of a block and those above them within it, for a tree of ``size`` leaves.

    A tree of several blocks has all levels in each, even in a last block of one leaf.
    """
    levels = [nodes]
    for level in range(BLOCK_LEVELS):
        if size > RUN**level:
            below = levels[-1]
            levels.append([digest("".join(below[i:i + RUN])) for i in range(0, len(below), RUN)])
    return levels


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their place in their tree (from 0) and the size of the tree.

    Rows are dealt by ranges and sorted there; counts per tree and range then say
    where each range begins.
    """
    dealt = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    seen = stored(dealt.withColumn("seen", F.monotonically_increasing_id()), "manifest-order")
    part = F.shiftright("seen", 33).alias("part")
    parts = seen.groupBy("tree", part).agg(F.min("seen").alias("first"), F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("tree", "part", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                         F.sum("rows").over(Window.partitionBy("tree")).alias("size"))
    placed = seen.withColumn("part", part).join(parts, ["tree", "part"])
    return placed.withColumn("place", F.col("seen") + F.col("shift")).drop("seen", "part", "shift")


def paths_up(nodes: DataFrame) -> DataFrame:
    """(tree, place, runs, spots, top) for every row of ``nodes`` (tree, place, size, node).

    ``runs`` has, for each level up to the tree's top, the hashes of the run that
    the node's branch is in, and ``spots`` the branch's place in it. Each level has a
    sixteenth of the nodes of the one below, so a few rounds suffice for any corpus.
    """
    parent = F.floor(F.col("place") / RUN)
    levels, most, width = [nodes], nodes.agg(F.max("size")).first()[0] or 0, 1
    while width < most:
        members = F.array_sort(F.collect_list(F.struct("place", "node")))
        runs = levels[-1].where(F.col("size") > width).groupBy("tree", "size", parent.alias("place")).agg(
            F.array_join(F.transform(members, lambda m: m["node"]), "").alias("run"))
        levels.append(stored(runs.withColumn("node", F.sha2("run", 256)), "manifest-level"))
        width *= RUN

    no_runs, no_spots = F.array().cast("array<string>"), F.array().cast("array<int>")
    paths = levels[-1].select("tree", "place", no_runs.alias("runs"), no_spots.alias("spots"), F.col("node").alias("top"))
    for below, above in reversed(list(pairwise(levels))):
        parents = above.select("tree", "place", "run").join(paths, ["tree", "place"]).withColumnRenamed("place", "parent")
        spot = F.pmod("place", F.lit(RUN)).cast("int")
        paths = below.select("tree", "place", "node", parent.alias("parent")).join(parents, ["tree", "parent"], "left").select(
            "tree", "place", F.coalesce(F.concat(F.array("run"), "runs"), no_runs).alias("runs"),
            F.when(F.col("run").isNotNull(), F.concat(F.array(spot), "spots")).otherwise(no_spots).alias("spots"),
            F.coalesce("top", "node").alias("top"))
    return stored(paths, "manifest-paths")


def prove_documents(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """The manifest of ``docs`` and a check of the texts that somebody ``received``.

    Needs the columns doc_id, source, lang, n_chars and text; ``received`` is the
    text to check for each row (by default the text itself). Returns a row per document:

    * leaf, subroot (of its source) and root;
    * proof_sha256: digest of all hashes beside its path, from the leaf to the root;
    * folded_root: the root that the received text gives with that proof, and
      verified, whether it is the root.

    Null is a source of its own, before all others. Rows that share a doc_id stand
    in the order of their leaves. Other columns are left out. An empty table gives
    an empty result.
    """
    ship_package(docs.sparkSession)
    fields = [F.col(name) for name in FIELDS]
    text = fields[-1] if received is None else received
    # Keys keep null apart from all names, and before them.
    leaves = docs.select("doc_id", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"),
                         leaf_hash(*fields).alias("node"), leaf_hash(*fields[:-1], text).alias("received"))
    leaves = numbered(leaves, ["doc_id", "node"]).withColumn("block", F.floor(F.col("place") / BLOCK))

    def reduce(key, rows):
        import pandas as pd

        tree, block, size = key
        top = levels_in_block(rows.sort_values("place")["node"].tolist(), size)[-1]
        return pd.DataFrame({"tree": [tree], "place": block, "size": -(-size // BLOCK), "node": top})

    blocks = leaves.select("tree", "block", "size", "place", "node").groupBy("tree", "block", "size").applyInPandas(
        reduce, "tree string, place long, size long, node string")
    in_source = paths_up(stored(blocks, "manifest-blocks"))
    subroots = in_source.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("top").alias("node"))
    sources = numbered(subroots, ["name"])
    to_root = paths_up(sources.drop("name")).withColumnRenamed("top", "root").join(sources.select("place", "name"), "place")
    outer = in_source.alias("s").join(to_root.alias("r"), F.col("s.tree") == F.col("r.name")).select(
        "s.tree", F.col("s.place").alias("block"), F.concat("s.runs", "r.runs").alias("runs"),
        F.concat("s.spots", "r.spots").alias("spots"), F.col("top").alias("subroot"), "root")

    def prove(leaves, outer):
        import pandas as pd

        leaves, above = leaves.sort_values("place"), outer.iloc[0]
        levels = levels_in_block(leaves["node"].tolist(), leaves["size"].iloc[0])
        rows = []
        for i, folded in enumerate(leaves["received"]):
            path = []
            for level in levels[:-1]:
                path.append(("".join(level[i - i % RUN:i - i % RUN + RUN]), i % RUN))
                i //= RUN
            beside = []
            for run, spot in chain(path, zip(above["runs"], above["spots"], strict=True)):
                left, right = run[:HASH_CHARS * spot], run[HASH_CHARS * (spot + 1):]
                beside += left, right
                folded = digest(left + folded + right)
            rows.append((digest("".join(beside)), folded, folded == above["root"]))
        proven = pd.DataFrame(rows, columns=["proof_sha256", "folded_root", "verified"])
        return pd.concat([leaves[["doc_id", "node"]].set_axis(["doc_id", "leaf"], axis=1).reset_index(drop=True), proven],
                         axis=1).assign(subroot=above["subroot"], root=above["root"])

    # Ids travel as text, since pandas turns whole numbers beside a null into floating ones.
    proven = leaves.withColumn("doc_id", F.col("doc_id").cast("string")).groupBy("tree", "block").cogroup(
        outer.groupBy("tree", "block")).applyInPandas(
        prove, "doc_id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
    return proven.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def prove_documents_at(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder, proven; a fifth of the texts are checked as received in lower case."""
    docs = read_table(spark, folder, "documents").select(*FIELDS)
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return prove_documents(docs, F.when(altered, F.translate("text", ascii_uppercase, ascii_lowercase)).otherwise(F.col("text")))
