"""Grouping words with their spelling variants, one letter apart.

Words are compared as multisets of letters. One inserted or deleted letter
changes one element of the multiset and a replaced one two, so the multisets,
seen as binary vectors, lie at most two apart. Each vector is cut into four
parts; at least two parts of near words are equal, so every choice of two parts
is a signature, and near words share one. A signature also holds the half of
the word that a single edit must leave alone, which keeps anagrams apart. Words
meet by an equality join on signatures, and each meeting is verified.

A word's form is its most frequent near word where that is at least twice as
frequent, and its root is the last word on the way from form to form. A table
without words gives an empty result; null texts have no words.
"""

from __future__ import annotations

from itertools import combinations

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.staging import staged

RUN = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS, DISTANCE = 4, 2


def words_of(text):
    """The runs of letters of a text column, A-Z in lower case."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(RUN), F.lit(0))


def count_words(docs: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n) of all words in ``docs`` (text) with enough letters and occurrences."""
    words = docs.select(F.explode(words_of(F.col("text"))).alias("word")).where(F.length("word") >= min_letters)
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def letter_signatures(word: str) -> list[str]:
    """The letters of every choice of parts that two edits of the vector may leave equal."""
    parts, seen = [""] * PARTS, {}
    for letter in sorted(word):
        seen[letter] = nth = seen.get(letter, 0) + 1
        parts[(ord(letter) + nth) % PARTS] += letter
    chosen = combinations(enumerate(parts), PARTS - DISTANCE)
    return ["".join(f"{i}{part}" for i, part in some) for some in chosen]


def halves(word: str, length: int) -> list[str]:
    """Beginning and end of ``word`` that a word of ``length`` letters, the shorter of the two, may share with it."""
    return [f"{length}<{word[: length // 2]}", f"{length}>{word[len(word) - length + length // 2 :]}"]


def signatures(words: pd.Series) -> pd.DataFrame:
    """Numbers that every word shares with its near words, as the shorter and as the longer of the two."""

    def keys(letters: list[str], shared: list[str]) -> list[int]:
        return [xxhash.xxh3_64_intdigest(f"{a}|{b}") - (1 << 63) for a in letters for b in shared]

    rows = []
    for word in words:
        letters, own = letter_signatures(word), halves(word, len(word))
        rows.append((keys(letters, own), keys(letters, own + halves(word, len(word) - 1))))
    return pd.DataFrame(rows, columns=["shorter", "longer"])


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): every ordered pair of ``words`` (word, n) one edit apart."""
    sign = F.pandas_udf(signatures, "shorter array<long>, longer array<long>")
    signed = staged(words.select("word", "n", sign("word").alias("s")), "word-signatures")
    short = signed.select(F.explode("s.shorter").alias("signature"), F.col("word").alias("a"), F.col("n").alias("a_n"))
    long = signed.select(F.explode("s.longer").alias("signature"), F.col("word").alias("b"), F.col("n").alias("b_n"))
    # Words of equal length meet in both orders; one order is enough to verify.
    ordered = (F.length("a") < F.length("b")) | ((F.length("a") == F.length("b")) & (F.col("a") < F.col("b")))
    met = short.join(long, "signature").where(ordered & (F.levenshtein("a", "b", 1) == 1))
    pairs = met.select("a", "a_n", "b", "b_n").distinct()
    both = F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")),
    )
    return pairs.select(F.inline(both))


def last_forms(links: DataFrame) -> DataFrame:
    """(word, root) for ``links`` (word, form) without cycles, by doubling the steps of every word."""
    steps = staged(links.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        longer = staged(
            steps.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), "_next"), "forms"
        )
        steps = longer.drop("_next")
        if longer.where("_next is not null").isEmpty():
            return steps


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of ``words`` (word, n)."""
    words = staged(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    formed = -F.col("best.n") >= times * F.col("n")
    found = staged(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(formed, F.col("best.near")).alias("form"), F.when(formed, -F.col("best.n")).alias("form_n"),
        ),
        "near-words",
    )
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
