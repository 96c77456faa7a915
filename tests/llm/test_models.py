"""Language, toxicity and quality on made-up texts; web page text on small pages."""

import math
import random
from collections import Counter

import pytest

from martlet.llm import html_text, language_id, quality, toxicity

def vocabulary(seed, vowels):
    rng = random.Random(seed)
    return ["".join(rng.choice("bdfgklmnprst") + rng.choice(vowels) for _ in range(rng.randint(2, 5))) for _ in range(300)]


WORDS = {"north": vocabulary(1, "aeiy"), "south": vocabulary(2, "aouw")}


def sentence(rng, lang, n=60):
    return " ".join(rng.choices(WORDS[lang], k=n))


@pytest.fixture(scope="module")
def labelled(spark):
    """Two invented languages; every fourth text has insults, every fifth is junk."""
    rng = random.Random(7)
    rows = []
    for i in range(400):
        lang = rng.choice(["north", "south"])
        text = sentence(rng, lang)
        if i % 4 == 0:
            text = " ".join(w if rng.random() > 0.1 else rng.choice(["zwixy", "qaffo", "vurk"]) for w in text.split())
        if i % 5 == 0:
            text = " ".join(w + "$$$" for w in text.split())
        rows.append((i, text, lang, int(i % 5 != 0), int(i % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, toxic int").cache()


def accuracy(rows, predicted, label):
    return sum(r[predicted] == r[label] for r in rows) / len(rows)


def test_language_of_unseen_texts(labelled, odd_docs):
    content = language_id.sample_training_text(labelled.where("doc_id % 3 > 0"), 64)
    rows = language_id.predict(labelled.where("doc_id % 3 = 0"), content).collect()
    assert accuracy(rows, "lang_pred", "lang") > 0.95
    odd = {r["doc_id"]: r for r in language_id.predict(odd_docs, content).collect()}
    assert all(odd[i]["lang_pred"] == "und" and not odd[i]["accepted"] for i in (0, 1, 2, 8))


def test_toxicity_of_unseen_texts(labelled, odd_docs):
    model = toxicity.fit_toxicity(labelled, labelled.where("doc_id % 3 > 0").select("doc_id", "toxic"))
    rows = [r.asDict() | {"p": int(r["score"] >= 0.5)} for r in toxicity.margins(labelled.where("doc_id % 3 = 0"), model).collect()]
    assert accuracy(rows, "p", "toxic") > 0.9
    assert all(0 <= r["score"] <= 1 for r in toxicity.margins(odd_docs, model).collect())


@pytest.mark.parametrize("frequent", [0, 1024])
def test_toxic_words_after_few_others_count_in_a_large_corpus(spark, monkeypatch, frequent):
    """Made-up texts of 40 words; one in every toxic text, of which there are many more than words."""
    monkeypatch.setattr(toxicity, "FREQUENT", frequent, raising=False)
    rng = random.Random(8)
    words = [a + b for a in ("ba", "ke", "lo", "mi", "nu") for b in ("da", "fe", "go", "hi", "pu", "ra", "se", "to")]
    rows = [(i, " ".join([*rng.choices(words, k=6), "vurk" if i % 2 else "tame", *rng.choices(words, k=6)]), i % 2) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs, docs.where("doc_id < 2600").select("doc_id", "toxic"))
    found = toxicity.margins(docs.where("doc_id >= 2600"), model).collect()
    assert all((r["score"] >= 0.5) == (r["toxic"] == 1) for r in found) and len(found) == 400


def kneser_ney(texts, vocabulary, base=None):
    """p(word, before) of a plain interpolated model; with ``base``, (its p of words, its p of pairs), one that backs off to it."""
    pairs = Counter(pair for t in texts for pair in zip(["", *t], t))
    after, starts = Counter(w for _, w in pairs), Counter(b for b, _ in pairs)
    times, d = Counter(), toxicity.DISCOUNT
    for (b, _), n in pairs.items():
        times[b] += n
    prior = toxicity.STRENGTH * (vocabulary + 1) if base else 0

    def word(w):
        rest = (d * len(after) + prior) * base[0](w) if base else (d * len(after) + 1) / (vocabulary + 1)
        return (max(after[w] - d, 0) + rest) / (len(pairs) + 1 + prior)

    def pair(w, b):
        if not base:
            return (max(pairs[b, w] - d, 0) + d * starts[b] * word(w)) / times[b] if times[b] else word(w)
        return (max(pairs[b, w] - d, 0) + (d * starts[b] + prior) * base[1](w, b) * word(w) / base[0](w)) / (times[b] + prior)

    return word, pair


def test_toxicity_weights_are_the_log_ratio_of_two_models(spark):
    """Made-up texts, short ones and rare words among them: no expression is left out."""
    rng = random.Random(9)
    rows = [(int(i % 3 == 0), " ".join(rng.choices(["cocktail", "cock", "ba", "ke", "lo", "vurk"][i % 3 :], k=i % 7))) for i in range(60)]
    split = [[t.split() for k, t in rows if k == label] for label in (0, 1)]
    size = len({w for t in split[0] + split[1] for w in t} | {""})
    ordinary = kneser_ney(split[0], size)
    toxic = kneser_ney(split[1], size, ordinary)
    counts = toxicity._expression_counts(toxicity._pair_counts(spark.createDataFrame(rows, "label int, text string")))
    weights = {r["key"]: r["weight"] for r in toxicity._weights(counts).collect()}
    constant = math.log(toxic[0]("unseen") / ordinary[0]("unseen"))
    for text in ("vurk", "cocktail ba ke", "cock cock lo vurk ba", "ke unseen ba lo"):
        words = text.split()
        ratio = sum(math.log(toxic[1](w, b) / ordinary[1](w, b)) - constant for b, w in zip(["", *words], words))
        found = sum(weights.get(int(key), 0.0) for key in toxicity.expressions(toxicity.word_hashes(text)))
        assert found == pytest.approx(ratio, abs=1e-9)


def test_quality_of_unseen_texts(labelled, odd_docs):
    model = quality.fit_quality(labelled, labelled.where("doc_id % 3 > 0").select("doc_id", "quality"))
    rows = [r.asDict() | {"k": int(r["kept"])} for r in quality.judge(labelled.where("doc_id % 3 = 0"), model).collect()]
    assert accuracy(rows, "k", "quality") > 0.95
    odd = {r["doc_id"]: r for r in quality.judge(odd_docs, model).collect()}
    assert [odd[0][c] for c in quality.COUNTS] == [0] * 5 and odd[0]["base_failed"] and not odd[0]["kept"]


def test_rule_counts():
    assert quality.count_rules("a b c\na b c\n\n#x") == (7, 8, 1, 1, 6)
    assert quality.count_rules("a a a a") == (4, 4, 0, 0, 4)
    assert quality.count_rules("") == (0, 0, 0, 0, 0)


def test_models_without_rows(no_docs, odd_docs, spark):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert language_id.predict(odd_docs, language_id.sample_training_text(no_docs)).where("lang_pred != 'und'").count() == 0
    assert toxicity.margins(odd_docs, toxicity.fit_toxicity(no_docs, none)).count() == odd_docs.count()
    assert quality.judge(odd_docs, quality.fit_quality(no_docs, none)).count() == odd_docs.count()


def test_page_text(spark):
    site = "<div>Site name</div>{}<div>Read more on this site</div>"
    pages = [
        (1, "http://h.example/a/1", site.format("<p>First &amp; only\n text</p>")),
        (2, "http://h.example/a/2", site.format("<p>Second<br>text</p>")),
        (3, "http://other.example/a/2", "<nav>Menu</nav><main><h1>T</h1><p>Body</main><form>Search</form><div class='ad'>Buy</div>"),
        (4, None, None), (5, "http://alone.example/", "<script>x='<p>'</script>plain <b>te</b>xt<!-- gone -->"),
        (6, "http://cut.example/", "<article><p>Unclosed <aside>side"),
    ]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    got = {r["page_id"]: r["text"] for r in html_text.extract(df).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == {1: "First & only text", 2: "Second text", 3: "T\nBody", 4: "", 5: "plain text", 6: "Unclosed"}
    assert html_text.extract(df.limit(0)).count() == 0
