"""Group documents whose word shingles overlap: an exact Jaccard similarity join.

Two sets of similarity t share one of the first tokens of each, whatever order
the tokens are put in: all but a share t of a set are enough. Here orders put
rare tokens first, so few unlike documents meet.

1. One reading counts shingles in a sketch of fixed size, from which the orders
   follow, and gives each document a key, equal for equal sets. Only distinct
   sets go on.
2. Sets that share a first token of the first order form groups. Groups with the
   same members are one.
3. Pairs of group members are checked: by short profiles of both sets, by the
   prefixes of the other orders, then in full. As only connected groups are asked for, each set is
   first compared with one leader of its group; members that are connected
   by then need no comparison. What is still apart is compared pair by pair, so no
   link is missed, while a large group of near copies costs one comparison each.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from malltide.llm.common import pair_tiles, stored
from malltide.llm.components import connected_components
from malltide.llm.shingles import mix, shingle_sets
from malltide.session import ship_package
from malltide.sources.tables import read_table

SKETCH_BITS = 20
SKETCH_SLOTS = 64
ORDERS = 3
PART_TOKENS = 500_000
TILE_SETS = 1024
TILE_CALLS = 1024


def set_key(tokens: np.ndarray) -> int:
    """A number for a set of tokens; equal sets have equal ones."""
    return int((mix(tokens, seed=9).sum(dtype=np.uint64) ^ np.uint64(len(tokens))).astype(np.int64))


def cell_of(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(64 - SKETCH_BITS)).astype(np.intp)


def first_tokens(tokens: np.ndarray, commonness: np.ndarray, order: int, percent: int) -> np.ndarray:
    """The tokens of a set that stand first in a global order: enough to meet every similar set.

    Orders go by how common a token's cell of the sketch is, then by a hash of their own.
    """
    n = len(tokens) - -(-percent * len(tokens) // 100) + 1
    if n >= len(tokens):
        return tokens
    rank = (commonness[cell_of(tokens)].astype(np.uint64) << np.uint64(56)) | (mix(tokens, seed=order) >> np.uint64(8))
    return tokens[np.argpartition(rank, n - 1)[:n]]


def profile(tokens: np.ndarray) -> bytes:
    """One bit for each of 2**k cells, four to eight times the tokens: whether an odd number of tokens fall in it."""
    bits = max(6, len(tokens).bit_length() + 2)
    cells = np.bincount((tokens & np.uint64((1 << bits) - 1)).astype(np.intp), minlength=1 << bits)
    return np.packbits((cells & 1).astype(np.uint8), bitorder="little").tobytes()


def folded_profile(profile: bytes, width: int) -> np.ndarray:
    """A profile as it is with fewer cells, ``width`` bytes of them."""
    return np.bitwise_xor.reduce(np.frombuffer(profile, dtype=np.uint64).reshape(-1, width // 8), axis=0)


def within_reach(apart, size_a, size_b, percent: int):
    """False only where sets are unlike: more tokens are in one of the two than similar sets allow.

    ``apart`` counts the cells in which two profiles differ, never more than those tokens.
    """
    smaller, larger = np.minimum(size_a, size_b), np.maximum(size_a, size_b)
    return (100 * smaller >= percent * larger) & ((100 + percent) * apart <= (100 - percent) * (smaller + larger))


def may_be_similar(a: bytes, b: bytes, size_a: int, size_b: int, percent: int) -> bool:
    """Whether two profiles allow that their sets are similar."""
    width = min(len(a), len(b))
    apart = np.bitwise_count(folded_profile(a, width) ^ folded_profile(b, width)).sum(dtype=np.int64)
    return bool(within_reach(apart, size_a, size_b, percent))


def likely_pairs(rows, percent: int):
    """Pairs (a, b, difference of profiles) of sets in a tile that may be similar and are not yet connected."""
    keys, groups, sizes = (rows[c].to_numpy() for c in ("set_key", "of", "size"))
    slices, widths = rows["slice"].to_numpy(), np.array([len(p) for p in rows["profile"]])
    two_slices = len(np.unique(slices)) > 1
    found = []
    for width in np.unique(widths):
        most = sizes[widths == width].max()
        around = np.flatnonzero((widths >= width) & (percent * sizes <= 100 * most))
        folded = np.stack([folded_profile(rows["profile"].iloc[i], width) for i in around])
        for k in np.flatnonzero(widths[around] == width):
            i = around[k]
            fits = (groups[around] != groups[i]) & (100 * np.minimum(sizes[around], sizes[i])
                                                    >= percent * np.maximum(sizes[around], sizes[i]))
            fits &= (widths[around] > width) | (keys[around] > keys[i])
            if two_slices:
                fits &= slices[around] != slices[i]
            near = np.flatnonzero(fits)
            apart = np.bitwise_count(folded[near] ^ folded[k]).sum(axis=1, dtype=np.int64)
            likely = within_reach(apart, sizes[around[near]], sizes[i], percent)
            found += [(keys[i], keys[j], d) for j, d in zip(around[near[likely]], apart[likely], strict=True)]
    return found


def similar(a: np.ndarray, b: np.ndarray, commonness: np.ndarray, percent: int) -> bool:
    """Whether two sets are similar. The prefixes of the other orders must meet before all tokens are compared."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    for order in range(1, ORDERS):
        heads = np.concatenate([first_tokens(s, commonness, order, percent) for s in (a, b)])
        heads.sort()
        if not (heads[1:] == heads[:-1]).any():
            return False
    both = np.concatenate([a, b])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def count_shingles(docs: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Stored (doc_id, n_shingles, set_key) of each document, and how common each cell of the sketch is."""
    import pyarrow as pa

    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n_shingles", "set_key", "slot", "counts"]

    def read(batches):
        sketch = np.zeros(1 << SKETCH_BITS, dtype=np.int64)
        ids = None
        for batch in batches:
            ids, sizes, keys, held, waiting = batch.column(0), [], [], [], 0
            for tokens in shingle_sets(batch.column(1)):
                sizes.append(len(tokens))
                keys.append(set_key(tokens) if len(tokens) else None)
                held.append(tokens)
                waiting += len(tokens)
                if waiting > 1 << 20:
                    sketch += np.bincount(cell_of(np.concatenate(held)), minlength=len(sketch))
                    held, waiting = [], 0
            if held:
                sketch += np.bincount(cell_of(np.concatenate(held)), minlength=len(sketch))
            nothing = pa.nulls(len(sizes))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                 nothing.cast(pa.int32()), nothing.cast(pa.binary())], names)
        if ids is not None:
            slots = [part.astype("<u4").tobytes() for part in np.split(sketch, SKETCH_SLOTS)]
            nothing = pa.nulls(SKETCH_SLOTS)
            yield pa.RecordBatch.from_arrays(
                [nothing.cast(ids.type), nothing.cast(pa.int64()), nothing.cast(pa.int64()),
                 pa.array(range(SKETCH_SLOTS), pa.int32()), pa.array(slots, pa.binary())], names)

    read_once = stored(docs.select("doc_id", "text").mapInArrow(
        read, f"doc_id {id_type}, n_shingles long, set_key long, slot int, counts binary"), "shingle-counts")

    def add(rows):
        import pandas as pd

        total = sum(np.frombuffer(part, dtype="<u4").astype(np.int64) for part in rows["counts"])
        # Steps of a fifth in the count tell common tokens from rare ones.
        level = np.minimum(255, 4 * np.log2(1 + total)).astype(np.uint8)
        return pd.DataFrame({"slot": rows["slot"].iloc[:1], "level": [level.tobytes()]})

    levels = (read_once.where("slot is not null").select("slot", "counts").groupBy("slot")
              .applyInPandas(add, "slot int, level binary").collect())
    commonness = np.zeros((SKETCH_SLOTS, (1 << SKETCH_BITS) // SKETCH_SLOTS), dtype=np.uint8)
    for row in levels:
        commonness[row["slot"]] = np.frombuffer(row["level"], dtype=np.uint8)
    return read_once.where("slot is null").drop("slot", "counts"), commonness.ravel()


def meeting_sets(docs: DataFrame, commonness: np.ndarray, n_tokens: int, percent: int) -> DataFrame:
    """Stored (meeting, set_key): sets that share a first token of the first order, by members."""
    import pyarrow as pa

    parts = max(64, -(-n_tokens * (100 - percent) // 100 // PART_TOKENS))

    def deal(batches):
        for batch in batches:
            heads = {}
            for tokens in shingle_sets(batch.column(0)):
                if len(tokens) and (key := set_key(tokens)) not in heads:
                    heads[key] = first_tokens(tokens, commonness, 0, percent)
            if not heads:
                continue
            tokens = np.concatenate(list(heads.values()))
            keys = np.repeat(np.array(list(heads), dtype=np.int64), [len(h) for h in heads.values()])
            part = (mix(tokens, seed=5) % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            # Within a part half a token tells tokens apart; a rare mix-up only lets more sets meet.
            tokens, keys, part = (tokens[order] >> np.uint64(32)).astype(np.uint32), keys[order], part[order]
            cuts = np.flatnonzero(np.diff(part)) + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(part[np.concatenate([[0], cuts])]),
                 pa.array([t.tobytes() for t in np.split(tokens, cuts)], pa.binary()),
                 pa.array([k.tobytes() for k in np.split(keys, cuts)], pa.binary())], ["part", "tokens", "keys"])

    def meet(rows):
        import pandas as pd

        tokens = np.frombuffer(b"".join(rows["tokens"]), dtype=np.uint32)
        keys = np.frombuffer(b"".join(rows["keys"]), dtype=np.int64)
        order = np.argsort(tokens, kind="stable")
        tokens, keys = tokens[order], keys[order]
        again = tokens[1:] == tokens[:-1]
        shared = np.concatenate([again, [False]]) | np.concatenate([[False], again])
        tokens, keys = tokens[shared], keys[shared]
        order = np.lexsort((keys, tokens))
        tokens, keys = tokens[order], keys[order]
        new = np.ones(len(keys), dtype=bool)
        new[1:] = (tokens[1:] != tokens[:-1]) | (keys[1:] != keys[:-1])
        tokens, keys = tokens[new], keys[new]
        if not len(keys):
            return pd.DataFrame({"meeting": [], "set_key": []}, dtype="int64")
        begins = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]]))
        sizes = np.diff(np.concatenate([begins, [len(keys)]]))
        names = np.add.reduceat(mix(keys.view(np.uint64), seed=4), begins).view(np.int64)
        _, chosen = np.unique(names, return_index=True)
        keep = np.zeros(len(begins), dtype=bool)
        keep[chosen] = True
        keep &= sizes > 1
        rows_kept = np.repeat(keep, sizes)
        return pd.DataFrame({"meeting": np.repeat(names, sizes)[rows_kept], "set_key": keys[rows_kept]})

    dealt = docs.select("text").mapInArrow(deal, "part int, tokens binary, keys binary")
    met = dealt.groupBy("part").applyInPandas(meet, "meeting long, set_key long")
    return stored(met.distinct(), "meetings")


def sets_of(docs: DataFrame, counted: DataFrame, keys: DataFrame) -> DataFrame:
    """Stored (set_key, size, profile, tokens) for ``keys``, each from a document that has the set.

    Equal rows of that document give the set once per task that reads them, which does no harm.
    """
    import pyarrow as pa

    holders = (counted.join(keys, "set_key").groupBy("set_key").agg(F.min("doc_id").alias("holder")))

    def read(batches):
        given = set()
        for batch in batches:
            found = []
            for wanted, tokens in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1)), strict=True):
                if wanted not in given and set_key(tokens) == wanted:
                    given.add(wanted)
                    found.append((wanted, len(tokens), profile(tokens), tokens.tobytes()))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(
                        zip(*found, strict=True), (pa.int64(), pa.int64(), pa.binary(), pa.binary()), strict=True)],
                    ["set_key", "size", "profile", "tokens"])

    texts = docs.join(holders, F.col("doc_id").eqNullSafe(F.col("holder"))).select("set_key", "text")
    return stored(texts.mapInArrow(read, "set_key long, size long, profile binary, tokens binary"), "shingle-sets")


def group_similar(docs: DataFrame, percent: int = 75) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles and component_id.

    Sets of five-word shingles link when their intersection has at least
    ``percent`` hundredths of their union. component_id is the smallest doc_id
    reachable by links. Texts of one to four words have one shingle; null and
    blank texts have none and link with nothing. Rows with the same doc_id are
    judged by their own texts. Other columns are left out.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    counted, commonness = count_shingles(docs)
    n_tokens = counted.agg(F.sum("n_shingles")).first()[0] or 0
    meetings = meeting_sets(docs, commonness, n_tokens, percent)
    met = meetings.select("set_key").distinct()
    sets = sets_of(docs, counted, met)
    profiles, sets = sets.drop("tokens"), sets.select("set_key", "tokens")
    calls = max(TILE_CALLS, meetings.count() // TILE_SETS)

    def prefilter(batches):
        for rows in batches:
            keep = [may_be_similar(*pair, percent) for pair in zip(
                rows["profile_a"], rows["profile_b"], rows["size_a"], rows["size_b"], strict=True)]
            yield rows.loc[keep, ["a", "b"]]

    def check(batches):
        for rows in batches:
            keep = [similar(np.frombuffer(a, dtype=np.uint64), np.frombuffer(b, dtype=np.uint64), commonness, percent)
                    for a, b in zip(rows["tokens_a"], rows["tokens_b"], strict=True)]
            yield rows.loc[keep, ["a", "b"]]

    def with_both(pairs: DataFrame, table: DataFrame) -> DataFrame:
        """Add the columns of ``table`` for both sets of each pair."""
        for side in "ab":
            pairs = pairs.join(table.select(*[F.col(c).alias(side if c == "set_key" else f"{c}_{side}")
                                              for c in table.columns]), side)
        return pairs

    def compare_tiles(rows):
        import pandas as pd

        pairs = [pair for _, tile in rows.groupby("tile") if len(tile) > 1 for pair in likely_pairs(tile, percent)]
        return pd.DataFrame(pairs, columns=["a", "b", "apart"], dtype="int64")

    def compare_nearest(rows):
        return compare_tiles(rows).sort_values(["a", "apart", "b"]).drop_duplicates("a")

    group = F.coalesce("component", "set_key")
    links, groups = None, None
    for step in ("leader", "nearest", "all"):
        now = meetings.withColumn("of", F.col("set_key"))
        if groups is not None:
            now = meetings.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left").select(
                "meeting", "set_key", group.alias("of"))
        apart = now.groupBy("meeting").agg(F.min("of").alias("low"), F.max("of").alias("high"), F.min(F.struct(
            F.xxhash64("set_key"), "set_key", "of")).alias("leader")).where("low != high")
        apart = stored(apart.select("meeting", "leader"), "groups-apart")
        if apart.isEmpty():
            break
        now = now.join(apart, "meeting")
        if step == "leader":
            # The leader that a set meets most often is the likeliest to be similar.
            pairs = (now.where("of != leader.of").groupBy("set_key", F.col("leader.set_key").alias("b")).count()
                     .groupBy("set_key").agg(F.max_by("b", F.struct("count", "b")).alias("b"))
                     .select(F.col("set_key").alias("a"), "b"))
            likely = with_both(pairs, profiles).mapInPandas(prefilter, "a long, b long")
        else:
            tiles = pair_tiles(now.select("meeting", "set_key", "of"), "meeting", "set_key", TILE_SETS)
            called = tiles.drop("meeting").join(profiles, "set_key").groupBy(F.pmod("tile", F.lit(calls)).alias("call"))
            if step == "nearest":
                likely = called.applyInPandas(compare_nearest, "a long, b long, apart long").groupBy("a").agg(
                    F.min_by("b", F.struct("apart", "b")).alias("b"))
            else:
                likely = called.applyInPandas(compare_tiles, "a long, b long, apart long").select("a", "b").distinct()
        likely = stored(likely, "likely-pairs")
        found = stored(with_both(likely, sets).mapInPandas(check, "a long, b long"), "similar-sets")
        links = found if links is None else links.union(found)
        groups = connected_components(links)

    grouped = counted.withColumn("group", F.col("set_key"))
    if groups is not None:
        grouped = counted.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("group", group)
    smallest = grouped.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``docs`` without documents similar to one with a smaller doc_id in their group.

    Equal rows become one. Documents without a word all stay.
    """
    first = group_similar(docs, percent).where("doc_id <=> component_id").select(F.col("doc_id").alias("first_id"))
    return docs.join(first.distinct(), F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi").distinct()


def group_similar_at(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-equal texts among all documents of a folder."""
    return group_similar(read_table(spark, folder, "documents"))
