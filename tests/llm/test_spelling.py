"""Spelling variants against brute force over all pairs of made-up words."""

import random

from martlet.llm import spelling


def edits(word, letters):
    cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + b[1:] for a, b in cut if b} | {a + x + b[k:] for a, b in cut for x in letters for k in (0, 1) if len(b) >= k} - {word}


def expected(counts):
    near = {w: sorted((-counts[v], v) for v in edits(w, "abcdé") & counts.keys()) for w in counts}
    form = {w: v[0][1] for w, v in near.items() if v and -v[0][0] >= 2 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return sorted(
        (w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()
    )


def test_variants_equal_brute_force(spark):
    rng = random.Random(11)
    counts = {"".join(rng.choices("abcdé", k=rng.randint(4, 7))): rng.choice([3, 3, 4, 6, 13, 30, 100]) for _ in range(1500)}
    counts |= {"a" * k: 3 * 2 ** (20 - k) for k in range(5, 20)}  # a long chain of forms
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = sorted(map(tuple, spelling.spelling_variants(words).collect()))
    assert got == expected(counts)


def test_words_are_counted_over_whole_texts(odd_docs, no_docs):
    found = {r["word"]: r["n"] for r in spelling.count_words(odd_docs, 3, 3).collect()}
    assert found["the"] == 18_003 and found["cat"] == 3 and found["word"] == 18_000
    assert spelling.spelling_variants(spelling.count_words(no_docs)).count() == 0
