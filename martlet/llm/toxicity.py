"""Toxicity by comparing two Kneser-Ney language models.

One model is learned from toxic and one from ordinary documents. Both give the
probability of each word after the one before it, and of words alone by how many
different words they follow. The toxic model backs off to the ordinary one: it
starts from the ordinary probabilities and departs from them as toxic texts give
evidence, so that their smaller number tells nothing by itself. A text's margin
is the mean log ratio of both probabilities per word, which a curve fitted to
labelled documents outside the models turns into a probability.

The counts cover every labelled document to learn from. Where toxic texts lack a
word or pair, both models differ by a constant, which the curve takes up. All other
ratios are kept as a table of weights: for words, for what may follow them, and for
pairs. Texts look the most frequent expressions up in memory
and are joined to the table for all others, so the size of the part in memory
changes the speed and never the scores. Null and empty texts score as a text
with margin 0. Words are runs of letters in lower case.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.calibration import fit_probability
from martlet.llm.staging import staged

FREQUENT = 1 << 20  # expressions looked up in memory
FILTER_WORDS = 1 << 19  # 64 bits each; they tell which other expressions may be in the table
CALIBRATION_DOCS = 8192
SENT_LABELS = 1 << 24  # up to so many labels travel to the texts; beyond that, texts travel to their labels
DISCOUNT = 0.75
STRENGTH = 200  # toxic texts weigh against so many ordinary words per distinct word; 60 to 600 do about as well
CLASSES = ("ordinary", "toxic")
WORD = re.compile(r"[^\W\d_]+")


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit number per word."""
    words = WORD.findall((text or "").lower())
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)


def words_before(words: np.ndarray) -> np.ndarray:
    """The word before each; 1 stands before the first, so that this pair's key is not the word's own."""
    return np.concatenate([[1], words[:-1]]).astype(np.int64)[: len(words)]


def expressions(words: np.ndarray) -> np.ndarray:
    """The keys in the table of weights of each word, of each as the one before, and of each pair."""
    before = words_before(words)
    turned = before.view(np.uint64) << np.uint64(1) | before.view(np.uint64) >> np.uint64(63)
    return np.concatenate([words, ~before, turned.view(np.int64) ^ words])


def _pair_key() -> Column:
    return F.shiftleft("before", 1).bitwiseOR(F.shiftrightunsigned("before", 63)).bitwiseXOR(F.col("word"))


@dataclass
class ToxicityModel:
    keys: np.ndarray  # sorted hashes of the most frequent expressions
    weights: np.ndarray
    filter: np.ndarray  # one bit per hash of the others, by its last bits
    others: DataFrame  # (key, weight)
    slope: float = 1.0
    intercept: float = 0.0


def _pair_counts(rows: DataFrame) -> DataFrame:
    """(before, word, ordinary, toxic): how often each pair occurs in each class of ``rows`` (label, text)."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [word_hashes(t) for t in batch.column("text").to_pylist()]
            if not sum(map(len, texts)):
                continue
            word, before = np.concatenate(texts), np.concatenate([words_before(w) for w in texts])
            toxic = np.repeat(batch.column("label").to_numpy(zero_copy_only=False), [len(w) for w in texts]).astype(np.int64)
            order = np.lexsort((before, word))  # rows of one word stand together, which compresses well
            word, before, toxic = word[order], before[order], toxic[order]
            first = np.flatnonzero(np.concatenate([[True], (np.diff(word) != 0) | (np.diff(before) != 0)]))
            marked = np.add.reduceat(toxic, first)
            every = np.diff(np.append(first, len(word)))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (before[first], word[first], every - marked, marked)], names=names)

    names = ["before", "word", *CLASSES]
    found = rows.select("label", "text").mapInArrow(pairs, ", ".join(f"{n} long" for n in names))
    # The pairs of one word share few tasks, but those of a very frequent one fill no task alone.
    dealt = found.withColumn("share", F.pmod("before", F.lit(64))).repartition("word", "share")
    return dealt.groupBy("word", "share", "before").agg(*[F.sum(c).alias(c) for c in CLASSES]).drop("share")


def _expression_counts(pairs: DataFrame) -> DataFrame:
    """Counts of every word (``before`` is null) and of every pair in toxic texts.

    Per class: how often the pair occurs or the word is followed, after how many different words it stands
    (``_after``), and how many different ones follow it (``_next``).
    """
    none = F.lit(0).cast("long")

    def row(word: str, before: Column, **counts: list[Column]) -> Column:
        values = [v.alias(f"{c}{kind}") for kind in ("", "_after", "_next") for c, v in zip(CLASSES, counts.get(kind, [none, none]))]
        return F.struct(F.col(word).alias("word"), before.alias("before"), *values)

    times, once = [F.col(c) for c in CLASSES], [(F.col(c) > 0).cast("long") for c in CLASSES]
    alone = F.lit(None).cast("long")
    uses = [row("word", alone, _after=once), row("before", alone, **{"": times, "_next": once})]
    pair = F.when(F.col("toxic") > 0, row("word", F.col("before"), **{"": times}))
    rows = pairs.select(F.explode(F.array(*uses, pair)).alias("use")).where("use is not null").select("use.*")
    return rows.groupBy("word", "before").agg(*[F.sum(c).alias(c) for c in rows.columns[2:]])


def _weights(counts: DataFrame) -> DataFrame:
    """(key, weight, n) of all expressions in toxic texts, from ``counts`` as ``_expression_counts`` gives them.

    A text's weights add up to its log ratio, less the same constant for every word.
    """
    words, pairs = counts.where("before is null").drop("before"), counts.where("before is not null")
    total = words.agg(
        F.count("*").alias("words"), *[F.sum(f"{c}_after").alias(c) for c in CLASSES],
        *[F.count_if(F.col(f"{c}_after") > 0).alias(f"{c}_words") for c in CLASSES],
    ).first()
    size = {c: (total[c] or 0) + 1.0 for c in CLASSES}
    prior = STRENGTH * (total["words"] + 1.0)

    def kept(count: str) -> Column:
        return F.greatest(F.col(count) - DISCOUNT, F.lit(0.0))

    backoff = prior + DISCOUNT * total["toxic_words"]
    ordinary = kept("ordinary_after") / size["ordinary"] + (DISCOUNT * total["ordinary_words"] + 1) / size["ordinary"] / (total["words"] + 1)
    words = words.where("toxic_after > 0 or toxic_next > 0").withColumn("p", ordinary)
    words = words.withColumn("alone", F.log1p(kept("toxic_after") / (F.col("p") * backoff)))
    held = prior + DISCOUNT * F.col("toxic_next")
    starts = words.where("toxic_next > 0").withColumn("held", held)

    known = starts.select(F.col("word").alias("before"), "held", F.col("ordinary").alias("followed"), F.col("ordinary_next").alias("next"))
    joined = pairs.join(words.select("word", "p", "alone"), "word").join(known, "before")
    usual = F.when(
        F.col("followed") > 0, (kept("ordinary") + DISCOUNT * F.col("next") * F.col("p")) / F.col("followed")
    ).otherwise(F.col("p"))
    expected = F.col("held") * usual * F.exp("alone") * (backoff / (size["toxic"] + prior))
    often = (F.col("ordinary") + F.col("toxic")).alias("n")
    return (
        words.select(F.col("word").alias("key"), F.col("alone").alias("weight"), (F.col("ordinary_after") + F.col("toxic_after")).alias("n"))
        .unionByName(starts.select(F.bitwise_not("word").alias("key"), F.log(F.col("held") / (F.col("toxic") + prior)).alias("weight"), often))
        .unionByName(joined.select(_pair_key().alias("key"), F.log1p(kept("toxic") / expected).alias("weight"), often))
    )


def labelled_texts(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """(label, text) of the ``texts`` (doc_id, text) that have one of ``labels`` (doc_id, label)."""
    if labels.count() > SENT_LABELS:
        return texts.join(labels, "doc_id").select("label", "text")
    table = labels.select(F.col("doc_id").cast("long"), "label").where("doc_id is not null").toArrow().sort_by("doc_id")
    known = texts.sparkSession.sparkContext.broadcast((table["doc_id"].to_numpy(), table["label"].to_numpy()))

    def label(ids: pa.Array) -> pa.Array:
        keys, found = known.value
        asked = ids.fill_null(-1).to_numpy(zero_copy_only=False)
        at = np.minimum(np.searchsorted(keys, asked), max(len(keys) - 1, 0))
        hit = (keys[at] == asked) & ids.is_valid().to_numpy(zero_copy_only=False) if len(keys) else np.zeros(len(asked), bool)
        return pa.array(found[at] if len(keys) else np.zeros(len(asked), np.int32), pa.int32(), mask=~hit)

    look_up = F.arrow_udf(label, "int")
    return texts.select(look_up(F.col("doc_id").cast("long")).alias("label"), "text").where("label is not null")


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from labelled documents (``toxic`` 0 or 1); a fifth of them only calibrates."""
    order = F.xxhash64(F.lit("toxicity"), F.col("doc_id"))
    known = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("label"), order.alias("o"))
    apart = F.pmod("o", F.lit(5)) == 0
    texts = docs.select("doc_id", "text")

    counts = staged(_expression_counts(_pair_counts(labelled_texts(texts, known.where(~apart)))), "expression-counts")
    weights = staged(_weights(counts), "weights")
    # All expressions with one count go the same way, so that no task has to sort them.
    sizes = weights.groupBy("n").count().toPandas().sort_values("n", ascending=False)
    fitting = sizes["n"][sizes["count"].cumsum() <= FREQUENT]
    least = int(fitting.min()) if len(fitting) else (1 << 63) - 1
    top, others = weights.where(F.col("n") >= least).toArrow().to_pandas(), weights.where(F.col("n") < least)
    top = top.sort_values("key")
    model = ToxicityModel(top["key"].to_numpy(np.int64), top["weight"].to_numpy(float), _filter(others), others.select("key", "weight"))
    sample = texts.join(known.where(apart).orderBy("o").limit(CALIBRATION_DOCS), "doc_id")
    scored = margins(sample, model).select("label", "margin").toPandas()
    model.slope, model.intercept = fit_probability(scored["margin"], scored["label"])
    return model


def _filter(others: DataFrame) -> np.ndarray:
    """One bit for the last bits of every key: where it is 0, ``others`` lacks the key."""
    place = F.shiftright("key", 6).bitwiseAND(F.lit(FILTER_WORDS - 1)).alias("place")
    bit = F.expr("shiftleft(1L, cast(key & 63 as int))")
    found = others.groupBy(place).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(FILTER_WORDS, np.int64)
    bits[found["place"].to_numpy()] = found["bits"].to_numpy()
    return bits.view(np.uint64)


def margins(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` without their text, with ``margin`` and ``score``, the probability that a document is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast((model.keys, model.weights, model.filter))

    @F.pandas_udf("words long, known double, open array<long>")
    def look_up(texts: pd.Series) -> pd.DataFrame:
        keys, weights, bits = shared.value
        rows = []
        for value in texts:
            words = word_hashes(value)
            own = np.sort(expressions(words))  # neighbours are found close together in memory
            total = 0.0
            if len(keys):
                at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
                hit = keys[at] == own
                total, own = float(weights[at[hit]].sum()), own[~hit]
            maybe = bits[own >> 6 & (FILTER_WORDS - 1)] >> (own & 63).view(np.uint64) & np.uint64(1)
            rows.append((len(words), total, own[maybe > 0]))
        return pd.DataFrame(rows, columns=["words", "known", "open"])

    kept = [c for c in docs.columns if c not in (text, "margin", "score")]
    found = docs.select(*kept, look_up.asNondeterministic()(F.col(text)).alias("_f")).withColumn("_row", F.monotonically_increasing_id())
    found = staged(found, "toxicity-lookups")
    rest = found.select("_row", F.explode("_f.open").alias("key")).join(model.others, "key").groupBy("_row").agg(F.sum("weight").alias("_rest"))
    total = F.col("_f.known") + F.coalesce("_rest", F.lit(0.0))
    margin = total / F.greatest(F.col("_f.words"), F.lit(1))
    curve = F.least(F.greatest(model.slope * F.col("margin") + model.intercept, F.lit(-50.0)), F.lit(50.0))
    return found.join(rest, "_row", "left").select(*kept, margin.alias("margin")).withColumn("score", 1 / (1 + F.exp(-curve)))
