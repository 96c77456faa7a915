"""Quality rules for documents: countable base rules and a learned verdict.

The verdict is a logistic regression on hashed word and character n-grams of
labelled documents, calibrated to probabilities on labelled documents it was
not fitted to. Texts are scored in Arrow batches against a fixed threshold.

Null and empty texts have no words and fail the base rules, as do texts in
which most words lie in repeated passages.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.calibration import fit_probability

LABELLED_DOCS = 8192  # bound of the training sample
BUCKETS = 1 << 14  # for each kind of n-gram
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = re.compile(r"[#*$%&|<>]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def count_rules(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, and words inside repeated three-word windows."""
    words = WORD.findall(text)
    lines, repeated = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in lines
            lines.add(line)
    windows = list(zip(words, words[1:], words[2:]))
    inside = 0
    if len(distinct := set(windows)) < len(windows):
        number = dict(zip(distinct, range(len(distinct))))
        which = np.fromiter(map(number.__getitem__, windows), np.int64, len(windows))
        again = np.bincount(which)[which] > 1
        covered = np.zeros(len(words), bool)
        for shift in range(3):
            covered[shift : len(windows) + shift] |= again
        inside = int(covered.sum())
    return len(words), sum(map(len, words)), len(SYMBOLS.findall(text)), repeated, inside


def hashed_ngrams(text: str) -> list[np.ndarray]:
    """Buckets of every word, word pair, and run of one, two and three bytes; each kind has its own range."""
    raw = text.encode()
    words = np.fromiter(map(crc32, raw.split()), np.uint32)
    letters = np.frombuffer(raw, np.uint8).astype(np.uint32)
    kinds = [
        words, words[:-1] * np.uint32(31) + words[1:], letters,
        letters[:-1] << np.uint32(8) | letters[1:],
        letters[:-2] << np.uint32(16) | letters[1:-1] << np.uint32(8) | letters[2:],
    ]
    shift = np.uint32(32 - 14)
    return [(k * np.uint32(2654435761) >> shift).astype(np.int64) + i * BUCKETS for i, k in enumerate(kinds) if len(k)]


@dataclass
class QualityModel:
    """Weights per bucket, and the curve from margin to the probability of good quality."""

    weights: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def margin(self, text: str) -> float:
        return float(sum(self.weights[kind].mean() for kind in hashed_ngrams(text)))

    def probability(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(text) + self.intercept, -50, 50))))


@F.udf(VectorUDT(), useArrow=False)
def _shares(text: str):
    kinds = [np.bincount(kind) / len(kind) for kind in hashed_ngrams(text or "")]
    shares = np.zeros(5 * BUCKETS)
    for kind in kinds:
        shares[: len(kind)] += kind
    at = np.flatnonzero(shares)
    return Vectors.sparse(5 * BUCKETS, at, shares[at])


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = LABELLED_DOCS) -> QualityModel:
    """Fit on up to ``sample`` labelled documents, drawn by a hash of their ids; a fifth of them calibrates."""
    order = F.xxhash64(F.lit("quality"), F.col("doc_id"))
    drawn = labels.where("quality is not null").select("doc_id", F.col("quality").cast("int").alias("label"))
    drawn = drawn.orderBy(order, "doc_id").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").where("text is not null")
    rows = rows.select("label", "text", (F.pmod(order, F.lit(5)) == 0).alias("apart"))
    rows = rows.repartition(8, "text").persist()  # a bounded sample
    fitted = rows.where("not apart").select("label", _shares("text").alias("features"))
    if fitted.select("label").distinct().count() < 2:
        rows.unpersist()
        return QualityModel(np.zeros(5 * BUCKETS), 1.0, 10.0)  # nothing to tell apart: keep
    model = LogisticRegression(regParam=0.01, maxIter=30).fit(fitted)
    found = QualityModel(model.coefficients.toArray())
    apart = rows.where("apart").select("label", "text").toPandas()
    rows.unpersist()
    if apart["label"].nunique() == 2:
        found.slope, found.intercept = fit_probability(apart["text"].map(found.margin), apart["label"])
    else:
        found.intercept = float(model.intercept)
    return found


def judge(docs: DataFrame, model: QualityModel, threshold: float = 0.5, text: str = "text") -> DataFrame:
    """``docs`` with the counts, ``base_failed``, ``probability`` of good quality and ``kept``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS) + ", probability double")
    def score(texts: pd.Series) -> pd.DataFrame:
        found = shared.value
        rows = [(*count_rules(t or ""), found.probability(t or "")) for t in texts]
        return pd.DataFrame(rows, columns=[*COUNTS, "probability"])

    added = {*COUNTS, "probability", "base_failed", "kept"}
    failed = (F.col("_s.n_words") < MIN_WORDS) | (
        100 * F.col("_s.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("_s.n_words")
    )
    return docs.withColumn("_s", score(F.col(text))).select(
        *[c for c in docs.columns if c not in added], "_s.*", failed.alias("base_failed"),
        (~failed & (F.col("_s.probability") >= threshold)).alias("kept"),
    )
