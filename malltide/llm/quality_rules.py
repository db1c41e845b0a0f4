"""Judge documents by rules that vote, weighed by weak supervision.

Each rule votes for or against a document or abstains. No rule has to pass:
expectation-maximisation over the votes of all documents estimates how often
each rule votes so for good and for bad ones, and a document's probability of
being good follows from its votes. Documents with equal votes are alike, so the
estimation needs only the number of documents per combination of votes, of
which there are at most 3 to the power of the number of rules.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from malltide.llm.common import WORD_PATTERN, let, stored, words_of
from malltide.sources.tables import read_table

INDEX_BITS = 24
INDEX_MASK = (1 << INDEX_BITS) - 1
#: Rules are to be written so that at most this share of good documents fails one.
FALSE_ALARMS = 0.002
HASH_MASK = 2**63 - 1 - INDEX_MASK


def window_keys(words: Column) -> Column:
    """One number for each window of three words: its hash above, its index below; sorted."""
    return F.sort_array(F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2))
        .bitwiseAND(HASH_MASK).bitwiseOR(i)))


def repeated_words(words: Column, window_keys: Column) -> Column:
    """Words that lie in a window of three words found twice or more in the list.

    Equal windows are neighbours among the sorted keys. The few neighbours with
    equal hashes are compared word by word.
    """
    def twins(keys: Column) -> Column:
        at = F.filter(F.transform(keys, lambda key, k: F.when(
            key.bitwiseXOR(F.get(keys, k - 1)) <= INDEX_MASK, k)), lambda k: k.isNotNull())
        return F.transform(at, lambda k: F.struct(
            F.get(keys, k - 1).bitwiseAND(INDEX_MASK).cast("int").alias("a"),
            F.get(keys, k).bitwiseAND(INDEX_MASK).cast("int").alias("b")))

    def same(pair: Column) -> Column:
        agree = [F.get(words, pair["a"] + j) == F.get(words, pair["b"] + j) for j in range(3)]
        return agree[0] & agree[1] & agree[2]

    def covered(starts: Column) -> Column:
        own = F.transform(starts, lambda start, k: F.least(
            F.lit(3), F.coalesce(F.get(starts, k + 1) - start, F.lit(3))))
        return F.aggregate(own, F.lit(0).cast("long"), lambda total, n: total + n)

    starts = F.flatten(F.transform(F.filter(let(window_keys, twins), same), lambda pair: F.array(pair["a"], pair["b"])))
    return let(F.sort_array(F.array_distinct(starts)), covered)


def text_counts(docs: DataFrame) -> DataFrame:
    """doc_id and the counts that the rules look at; null texts count as having no words.

    n_words, word_chars (code points in words), n_symbols (characters of
    #*$%&|<>), n_lines (lines with a word), n_dup_lines (those equal to an earlier
    one), n_repeat_words (see ``repeated_words``), n_upper (capital letters).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select("doc_id", text.alias("text"), words_of(text).alias("words"))
    split = split.withColumn("windows", window_keys(F.col("words")))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    counted = split.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (
            F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("by_line"),
        F.when(F.size("windows") > 1, repeated_words(F.col("words"), F.col("windows"))).otherwise(0)
        .alias("n_repeat_words"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_upper"))
    return counted.select("doc_id", "n_words", "word_chars", "n_symbols", "by_line.n_dup_lines", "n_repeat_words",
                          "by_line.n_lines", "n_upper")


def share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


def rule(bad: Column, good: Column) -> Column:
    """-1 against the document, 1 for it, 0 to abstain."""
    return F.when(bad, -1).when(good, 1).otherwise(0)


def default_rules() -> dict[str, Column]:
    """Rules over the columns of ``text_counts``."""
    symbols, capitals = share("n_symbols", "word_chars"), share("n_upper", "word_chars")
    repeats, lines = share("n_repeat_words", "n_words"), share("n_dup_lines", "n_lines")
    word = share("word_chars", "n_words")
    return {
        "few_symbols": rule(symbols > 0.04, symbols < 0.02),
        "few_capitals": rule(capitals > 0.4, capitals < 0.2),
        "few_repeats": rule(repeats > 0.4, repeats < 0.2),
        "few_equal_lines": rule((lines > 0.5) & (F.col("n_lines") > 3), (lines < 0.1) & (F.col("n_lines") > 3)),
        "usual_words": rule((word < 2) | (word > 14), (word > 3) & (word < 10)),
        "long_enough": rule(F.col("n_words") < 50, F.col("n_words") > 100),
    }


def estimate(patterns: Mapping[tuple[int, ...], int], rounds: int = 100) -> tuple[float, list[dict[int, tuple[float, float]]]]:
    """Share of good documents, and for each rule and vote its probability for good and for bad ones.

    ``patterns`` counts documents by their votes. The first estimate takes every
    rule for right more often than not, and none may later come out as failing more
    than ``FALSE_ALARMS`` of the good ones: a fault that only one rule sees would
    otherwise pass for a trait of good documents. Abstaining says nothing.
    """
    n_rules = len(next(iter(patterns), ()))
    good = 0.8
    table = [{1: (1 - FALSE_ALARMS, 0.6), -1: (FALSE_ALARMS, 0.4), 0: (1.0, 1.0)} for _ in range(n_rules)]
    for _ in range(rounds):
        weights = {votes: n * posterior(votes, good, table) for votes, n in patterns.items()}
        total, all_good = sum(patterns.values()), sum(weights.values())
        good = min(0.99, max(0.01, (all_good + 1) / (total + 2)))
        for j in range(n_rules):
            mass = {v: [1e-9, 1e-9] for v in (1, -1)}
            for votes, n in patterns.items():
                if votes[j]:
                    mass[votes[j]][0] += weights[votes]
                    mass[votes[j]][1] += n - weights[votes]
            # A few imagined votes keep a rule that never erred from deciding alone.
            fails_good = min(FALSE_ALARMS, (mass[-1][0] + 0.01) / (mass[1][0] + mass[-1][0] + 10))
            fails_bad = max(2 * FALSE_ALARMS, (mass[-1][1] + 4) / (mass[1][1] + mass[-1][1] + 10))
            table[j] = {1: (1 - fails_good, 1 - fails_bad), -1: (fails_good, fails_bad), 0: (1.0, 1.0)}
    return good, table


def posterior(votes: tuple[int, ...], good: float, table: list[dict[int, tuple[float, float]]]) -> float:
    """Probability that a document with these votes is good."""
    odds = math.log(good / (1 - good)) + sum(math.log(row[v][0] / row[v][1]) for row, v in zip(table, votes, strict=True))
    return 1 / (1 + math.exp(-max(-700.0, min(700.0, odds))))


def judge_quality(docs: DataFrame, rules: Mapping[str, Column] | None = None, threshold: float = 0.5) -> DataFrame:
    """Counts, votes and verdict for each row of ``docs`` (needs doc_id and text).

    Adds vote_<rule> for each rule, p_good, base_failed and kept. base_failed
    marks texts under 50 words or with over half of the words in repeated
    windows; such a text is never kept. Others are kept if p_good reaches
    ``threshold``. Other columns of ``docs`` are left out; null and empty texts
    fail; an empty table gives an empty result.
    """
    rules = dict(rules or default_rules())
    counts = stored(text_counts(docs), "quality-counts")
    voted = counts.withColumns({f"vote_{name}": vote.cast("int") for name, vote in rules.items()})
    names = [f"vote_{name}" for name in rules]
    patterns = {tuple(row[:-1]): row[-1] for row in voted.groupBy(*names).count().collect()}
    # Without documents any estimate will do.
    good, table = estimate(patterns or {(1,) * len(names): 1})
    odds = F.lit(math.log(good / (1 - good)))
    for name, row in zip(names, table, strict=True):
        odds = odds + F.when(F.col(name) == 1, math.log(row[1][0] / row[1][1])).when(
            F.col(name) == -1, math.log(row[-1][0] / row[-1][1])).otherwise(0.0)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (voted.withColumn("p_good", 1 / (1 + F.exp(-odds)))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("p_good") >= threshold)))


def judge_quality_at(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document of a folder."""
    judged = judge_quality(read_table(spark, folder, "documents").select("doc_id", "text"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *[c for c in judged.columns if c not in first])
