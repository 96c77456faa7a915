"""The language model against counts in plain Python, and its trie against dictionaries."""

import collections
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from martlet.llm.language_model import score_documents
from martlet.llm.ngram_trie import STRENGTH, EliasFano


@pytest.mark.parametrize("step", [0, 1, 7, 1000, 10**9])
def test_rising_integers_come_back(step):
    rng = np.random.default_rng(step)
    values = np.cumsum(rng.integers(0, step + 1, 3000))
    at = rng.permutation(3000)
    assert (EliasFano.of(values)[at] == values[at]).all()


def expected(texts, learned, order):
    """Scores by the same smoothing, from counts of whole tuples."""
    split = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), ""] for t in texts]
    counts = collections.Counter()
    for tokens, known in zip(split, learned):
        opened = ["", *tokens]
        for i in range(1, len(opened)):
            counts.update(tuple(opened[i - k + 1 : i + 1]) for k in range(1, order + 1) if k <= i + 1 and known)
    total = sum(n for gram, n in counts.items() if len(gram) == 1)
    every = total + 0.1 * (sum(len(gram) == 1 for gram in counts) + 1)

    def likely(gram):
        if len(gram) == 1:
            return (counts[gram] + 0.1) / every
        before = counts[gram[:-1]]
        return (counts[gram] + STRENGTH * likely(gram[1:])) / (before + STRENGTH) if before else likely(gram[1:])

    rows = []
    for tokens in split:
        opened = ["", *tokens]
        base = sum(math.log10(likely((t,))) for t in tokens)
        score = sum(math.log10(likely(tuple(opened[max(0, i - order + 1) : i + 1]))) for i in range(1, len(opened)))
        rows.append((len(tokens), sum(counts[(t,)] > 0 for t in tokens), total, base, score))
    return rows


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_plain_counts(spark, texts, order):
    rng = random.Random(order)
    made_up = [" ".join(rng.choices("the cat sat on a mat and it Was fat".split(), k=rng.randint(0, 30))) for _ in range(80)]
    texts = [t if t is None or len(t) < 10**5 else t[:4000] for t in texts] + made_up
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in score_documents(docs, F.col("doc_id") % 3 > 0, order, size=900).collect()}
    for i, row in enumerate(expected(texts, [i % 3 > 0 for i in range(len(texts))], order)):
        found = tuple(got[i])[2:]
        assert found[:3] == row[:3] and found[3:] == pytest.approx(row[3:], abs=row[0] * order / 4096 + 1e-9), texts[i]


def test_without_training_documents_or_rows(odd_docs, no_docs, texts):
    assert {r["score"] for r in score_documents(odd_docs, F.lit(None).cast("boolean")).collect()} == {0.0}
    assert score_documents(no_docs, F.lit(True)).count() == 0
