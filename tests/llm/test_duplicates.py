"""Exact and near duplicates against brute force."""

import collections
import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from martlet.llm import exact_dedup, near_dedup

BLANKS = str.maketrans("", "", " \t\n\x0b\x0c\r")


def equal_texts(rows):
    groups = collections.defaultdict(list)
    for i, text in rows:
        groups[(text or "").translate(BLANKS)].append((-len(text or ""), i))
    return sorted(
        (i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(key.encode()).hexdigest())
        for key, g in groups.items() for _, i in g
    )


def similar_texts(rows):
    sets, parent = {}, {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        parent[i] = i

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            x, y = sorted((root(a), root(b)))
            parent[y] = x
    return sorted((i, len(s), root(i)) for i, s in sets.items())


def result(df):
    return sorted(map(tuple, df.collect()))


def test_odd_texts(odd_docs, texts):
    rows = list(enumerate(texts))
    assert result(exact_dedup.exact_duplicates(odd_docs)) == equal_texts(rows)
    assert result(near_dedup.near_duplicates(odd_docs)) == similar_texts(rows)


def test_empty_table(no_docs):
    assert exact_dedup.exact_duplicates(no_docs).count() == 0
    assert near_dedup.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("frequent", [0, 1024])
def test_names_over_several_levels(spark, tmp_path, monkeypatch, frequent):
    """Short blocks give several levels of names, with and without frequent keys looked up."""
    rng = random.Random(4)
    rows = [(i, "".join(rng.choices("ab ", k=rng.choice([0, 1, 5, 6, 17, 40])))) for i in range(200)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "docs"))
    named = exact_dedup.name_documents
    monkeypatch.setattr(exact_dedup, "FREQUENT", frequent)
    monkeypatch.setattr(exact_dedup, "name_documents", lambda docs, text: named(docs, text, block=3))
    assert result(exact_dedup.exact_duplicates(spark.read.parquet(str(tmp_path / "docs")))) == equal_texts(rows)


def test_near_copies_with_few_and_many_edits(spark):
    """Made-up texts: copies of a few bases with edits around the threshold, and a passage they all share."""
    rng = random.Random(6)
    words = [f"w{i}" for i in range(400)]
    bases = [rng.choices(words, k=n) for n in (12, 40, 90, 90)]
    rows = []
    for i in range(160):
        text = list(rng.choice(bases))
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            text[rng.randrange(len(text))] = rng.choice(words)
        rows.append((i, " ".join([*text, "shared closing passage of six words"])))
    assert result(near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))) == similar_texts(rows)


def test_sketches_never_overstate_the_difference():
    """Random sets of very different sizes, from none in common to all."""
    rng = np.random.default_rng(3)
    for size in (0, 1, 63, 65, 400, 5000):
        for shared in (0, size // 2, size):
            pool = rng.integers(-(2**63), 2**63 - 1, 2 * size - shared + 9)
            one, other = np.unique(pool[:size]), np.unique(pool[size - shared :])
            bound = near_dedup.least_difference(near_dedup.parity_sketch(one), near_dedup.parity_sketch(other))
            assert bound <= len(np.setxor1d(one, other))
            assert size < 400 or shared or bound > size / 4


def test_texts_from_one_template_with_different_lengths(spark):
    """Made-up texts: a template of varying length with one word changed, so that some pairs are just similar."""
    words = [f"t{i}" for i in range(70)]
    rows = [(i, " ".join([*words[: 12 + i % 55], f"name{i}", *words[60 : 60 + i % 7]])) for i in range(220)]
    assert result(near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))) == similar_texts(rows)


def test_texts_that_only_share_a_passage_are_not_paired(spark, monkeypatch):
    """Made-up texts, half of each the same, in tasks of their own: short sketches keep them apart where they meet."""
    paired, compare = [], near_dedup.similar_pairs

    def similar_pairs(pairs, *rest):
        paired.append(pairs.count())
        return compare(pairs, *rest)

    monkeypatch.setattr(near_dedup, "similar_pairs", similar_pairs)
    shared = " ".join(f"same{i}" for i in range(30))
    rows = [(d, f"{shared} " + " ".join(f"own{d}x{i}" for i in range(30))) for d in range(8)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 8), "doc_id long, text string")
    assert all(r["component_id"] == r["doc_id"] for r in near_dedup.near_duplicates(docs).collect())
    assert paired[0] > 0 and paired[1] == 0
