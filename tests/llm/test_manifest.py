"""The hash manifest on small made-up rows, against trees built in plain Python."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from malltide.llm import manifest


RESULTS = ("leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(row, text) -> str:
    fields = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))


def tree(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i:i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def climb(levels: list[list[str]], i: int, node: str) -> tuple[list[str], str]:
    beside = []
    for level in levels[:-1]:
        run = level[i - i % 16:i - i % 16 + 16]
        beside += run[:i % 16] + run[i % 16 + 1:]
        run[i % 16] = node
        node, i = digest("".join(run)), i // 16
    return beside, node


def test_proofs_equal_plain_trees(spark):
    """One source fills several blocks, with one leaf in the last; others have one row, null or a long text."""
    sizes = {"hot": 2 * manifest.BLOCK + 1, None: 17, "": 1, "é": 16, "z" * 50: 33} | {f"s{i}": 1 + i % 3 for i in range(20)}
    rows = [(source, i) for source, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "source string, i long").select(
        (F.xxhash64("source", "i")).alias("doc_id"), "source", F.when(F.col("i") % 3 > 0, "en").alias("lang"), F.col("i").alias("n_chars"),
        F.when(F.col("i") % 5 == 0, None).when(F.col("i") == 7, F.repeat(F.lit("Long "), 50_000)).otherwise(
            F.concat(F.lit("Text é "), "i")).alias("text"), F.lit(1).alias("node"), F.lit(1).alias("tree"))
    received = F.when(F.col("i") % 4 == 0, F.lower("text")).otherwise(F.col("text"))
    got = {r.doc_id: r for r in manifest.prove_documents(
        df.withColumn("i", F.col("n_chars")), received).collect()}
    by_source: dict = {}
    for r in df.collect():
        by_source.setdefault(r.source, []).append(r)
    names = sorted(by_source, key=lambda name: (name is not None, (name or "").encode()))
    trees = {}
    for name in names:
        by_source[name].sort(key=lambda r: r.doc_id)
        trees[name] = tree([leaf(r, r.text) for r in by_source[name]])
    top = tree([trees[name][-1][0] for name in names])
    assert len(got) == len(rows)
    for at, name in enumerate(names):
        for i, r in enumerate(by_source[name]):
            text = r.text.lower() if r.text and r.n_chars % 4 == 0 else r.text
            low, node = climb(trees[name], i, leaf(r, text))
            high, node = climb(top, at, node)
            expected = (trees[name][0][i], trees[name][-1][0], top[-1][0], digest("".join(low + high)), node, text == r.text)
            assert tuple(got[r.doc_id][key] for key in RESULTS) == expected


def test_odd_rows(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    df = spark.createDataFrame([(None, None, None, None, None), (1, "a", None, 1, "x"), (1, "a", None, 1, "x"), (2**60 + 1, "a", "en", 1, "")], schema)
    rows = manifest.prove_documents(df).collect()
    assert sorted((r.doc_id or 0) for r in rows) == [0, 1, 1, 2**60 + 1] and all(r.verified for r in rows)
    assert manifest.prove_documents(df.where("false")).count() == 0
    one = manifest.prove_documents(df.limit(1)).first()
    assert one.leaf == one.subroot == one.root == digest("-----") and one.proof_sha256 == digest("")
