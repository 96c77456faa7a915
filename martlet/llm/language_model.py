"""Scoring texts by an n-gram language model of the corpus itself.

Documents are cut into slices of bounded size. Every slice counts its distinct
n-grams and asks for their counts in all training documents; the questions are
packed and dealt out by a hash of the n-gram, summed, and answered. A slice then
builds the part of the model that its own texts can touch (see ``ngram_trie``)
and scores them with it. So every n-gram of the corpus counts, and no task
holds more than its share of them.

Words are what white space separates, A-Z in lower case; every text closes with
an end token. Null and empty texts are that token alone. Repeated rows count
and are scored as often as they come. Without training documents nothing is
known and every token has the probability of an unseen one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.ngram_trie import STRENGTH, NgramTrie
from martlet.llm.staging import staged

ORDER = 2
SLICE_BYTES = 6 << 20
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
ADDED = 0.1  # to the count of every word and of one unseen word
SLICE = "slice long, doc_ids array<long>, learned array<boolean>, sizes array<long>, words binary, tokens binary"
RESULT = "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def pack(values: np.ndarray) -> bytes:
    """Compressed integers; bytes of equal weight stand together."""
    return zstandard.ZstdCompressor(level=1).compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes())


def unpack(packed: bytes, kind: str) -> np.ndarray:
    flat = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    return np.ascontiguousarray(flat.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def slice_documents(docs: DataFrame, learned: Column, size: int = SLICE_BYTES) -> DataFrame:
    """``docs`` (doc_id, text) as rows of about ``size`` bytes of text: hashes of their words, and texts as word numbers."""

    def numbered(number: int, rows: list[tuple]) -> pa.RecordBatch:
        texts = [text.encode().translate(LOWER).split() for _, text, _ in rows]
        words = dict.fromkeys([b"", *(w for text in texts for w in text)])
        place = dict(zip(words, range(len(words))))
        tokens = np.fromiter((i for text in texts for i in (*map(place.__getitem__, text), 0)), np.uint32)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        row = (number, [r[0] for r in rows], [r[2] for r in rows], [len(t) + 1 for t in texts], hashes.tobytes(), pack(tokens))
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, row))], schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, rows, held = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for doc, text, known in zip(*batch.columns):
                rows.append((doc.as_py(), text.as_py() or "", known.as_py()))
                held += len(rows[-1][1])
                if held >= size:
                    yield numbered(number, rows)
                    number, rows, held = number + 1, [], 0
        if rows:
            yield numbered(number, rows)

    kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
    schema = pa.schema(list(zip([field.split()[0] for field in SLICE.split(", ")], kinds)))
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(learned, F.lit(False)).alias("learned"))
    return rows.mapInArrow(cut, SLICE)


def ngrams(tokens: np.ndarray, words: np.ndarray, order: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Per length: context and word of every distinct n-gram, its hash, and which of them ends at each token."""
    tokens, before = tokens.astype(np.int64), np.zeros(len(tokens), np.int64)
    hashes, opening = np.zeros(1, np.uint64), np.concatenate([[0], tokens[:-1]]) == 0
    for length in range(1, order + 1):
        distinct, ending = np.unique(before * len(words) + tokens, return_inverse=True)
        context, word = np.divmod(distinct, len(words))
        hashes = (hashes[context] ^ words[word]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
        yield context, word, hashes, ending
        before = np.concatenate([[0], ending[:-1]])
        if length > 1:  # a text's first word has no longer context than the end before it
            before[opening] = len(distinct)
            hashes = np.append(hashes, np.uint64(length))


def ask(slices: DataFrame, shards: int, order: int) -> DataFrame:
    """(length, shard, slice, hashes, counts): the n-grams of every slice and their counts in its training documents."""

    def questions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = np.array([i * (1 << 64) // shards for i in range(1, shards)], np.uint64)
        for batch in batches:
            for row in range(batch.num_rows):
                one = {c: batch.column(c)[row].as_py() for c in ("slice", "learned", "sizes", "words", "tokens")}
                learned = np.repeat(one["learned"], one["sizes"])
                found = ngrams(unpack(one["tokens"], "<u4"), np.frombuffer(one["words"], np.uint64), order)
                for length, (context, _, hashes, ending) in enumerate(found, 1):
                    counts = np.bincount(ending[learned], minlength=len(context)).astype(np.uint32)
                    by_hash = np.argsort(hashes, kind="stable")
                    hashes, counts = hashes[by_hash], counts[by_hash]
                    ends = [0, *np.searchsorted(hashes, bounds).tolist(), len(hashes)]
                    rows = [
                        (length, shard, one["slice"], pack(hashes[a:b]), pack(counts[a:b]))
                        for shard, (a, b) in enumerate(zip(ends, ends[1:])) if a < b
                    ]
                    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)

    schema = pa.schema([("length", pa.int64()), ("shard", pa.int64()), ("slice", pa.int64()), ("hashes", pa.binary()), ("counts", pa.binary())])
    return slices.mapInArrow(questions, "length long, shard long, slice long, hashes binary, counts binary")


def answer(questions: DataFrame) -> DataFrame:
    """(length, shard, slice, counts, distinct, total): the counts over all slices, in the order asked.

    ``distinct`` and ``total`` tell, once per shard, how many n-grams occur and how often.
    """

    def add_up(asked: pa.Table) -> pa.Table:
        rows = asked.to_pylist()
        hashes = [unpack(r["hashes"], "<u8") for r in rows]
        distinct, which = np.unique(np.concatenate(hashes), return_inverse=True)
        counts = np.zeros(len(distinct), np.int64)
        np.add.at(counts, which, np.concatenate([unpack(r["counts"], "<u4") for r in rows]))
        ends = np.cumsum([0, *map(len, hashes)]).tolist()
        once = [(int((counts > 0).sum()), int(counts.sum()))] + [(0, 0)] * len(rows)
        return pa.Table.from_pylist([
            {"length": r["length"], "shard": r["shard"], "slice": r["slice"], "counts": pack(counts[which[a:b]]), "distinct": d, "total": t}
            for r, a, b, (d, t) in zip(rows, ends, ends[1:], once)
        ], schema)

    names = ["length", "shard", "slice", "counts", "distinct", "total"]
    schema = pa.schema([(n, pa.binary() if n == "counts" else pa.int64()) for n in names])
    return questions.groupBy("length", "shard").applyInArrow(
        add_up, "length long, shard long, slice long, counts binary, distinct long, total long"
    )


def score_documents(
    docs: DataFrame, learned: Column, order: int = ORDER, size: int = SLICE_BYTES, strength: float = STRENGTH
) -> DataFrame:
    """Log10 probabilities of all ``docs`` (doc_id, text), learned from those for which ``learned`` is true.

    ``score`` is the model's, ``base_score`` that of single words, of which
    ``n_known`` occur among the ``train_tokens`` learned from.
    """
    slices = staged(slice_documents(docs, learned, size), "text-slices")
    answers = staged(answer(ask(slices, max(1, slices.count() // 2), order)), "ngram-counts")
    distinct, total = answers.where("length = 1").agg(F.sum("distinct"), F.sum("total")).first()
    train_tokens, every = total or 0, (total or 0) + ADDED * ((distinct or 0) + 1)

    def unigram(counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + ADDED) / every)

    def score(texts: pa.Table, counted: pa.Table) -> pa.Table:
        one = texts.to_pylist()[0]
        tokens, words = unpack(one["tokens"], "<u4"), np.frombuffer(one["words"], np.uint64)
        found = sorted(counted.to_pylist(), key=lambda r: (r["length"], r["shard"]))
        levels = []
        for length, (context, word, hashes, ending) in enumerate(ngrams(tokens, words, order), 1):
            counts = np.zeros(len(context), np.int64)
            counts[np.argsort(hashes, kind="stable")] = np.concatenate(
                [unpack(r["counts"], "<i8") for r in found if r["length"] == length]
            )
            levels.append((context, word, counts))
            if length == 1:
                own = counts[ending]
        logs = NgramTrie(levels, unigram, strength).score(tokens)
        starts = np.cumsum([0, *one["sizes"][:-1]])
        sums = [np.add.reduceat(x, starts) for x in ((own > 0).astype(np.int64), unigram(own), logs)]
        columns = [one["doc_ids"], one["learned"], one["sizes"], sums[0], [train_tokens] * len(starts), *sums[1:]]
        return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    names = [field.split()[0] for field in RESULT.split(", ")]
    kinds = [pa.int64(), pa.bool_(), *[pa.int64()] * 3, *[pa.float64()] * 2]
    return slices.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(score, RESULT)
