"""Byte-level BPE encoding and decoding of whole texts.

The corpus' most frequent words are merged once and compiled into a lexicon
(see ``lexicon``) that Spark ships to every executor. Tasks look words up
there and merge only the words it lacks, by the tokenizer's own model, so the
size of the lexicon changes the speed and never the ids.

Ids are kept packed, four little-endian bytes each. Null text counts as empty
and has no ids. The text of a special token becomes that token's id, as the
tokenizers library does by default.
"""

from __future__ import annotations

import json
import os
import re
import tempfile
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.lexicon import Lexicon, compile_lexicon
from martlet.llm.tokens import MergedWords
from martlet.llm.words import SETTLED, SPACED, byte_letters

FREQUENT_WORDS = 65_536
LONGEST_WORD = 64  # bytes; longer words stay out of the lexicon, whose words pass through Spark's driver
SLICE_CHARS = 1 << 20  # texts are encoded together up to this size


class Bpe:
    """Vocabulary, merges and word splitting of one byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.at_special = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        byte_of = {c: b for b, c in enumerate(byte_letters())}
        self.bytes = {i: bytes(byte_of[c] for c in token) for token, i in spec["model"]["vocab"].items()}
        self.bytes |= {i: text.encode() for text, i in self.special.items()}
        self.library = Tokenizer.from_file(path)
        self.merged = MergedWords(self.library.model)

    def parts(self, text: str) -> Iterator[tuple[str, int | None]]:
        """Stretches of ordinary text, and special tokens with their id."""
        end = 0
        for hit in self.at_special.finditer(text):
            yield text[end : hit.start()], None
            yield hit[0], self.special[hit[0]]
            end = hit.end()
        yield text[end:], None

    def words(self, text: str) -> list[str]:
        """Words that are merged on their own; together they are the text."""
        if SETTLED.fullmatch(text):
            return SPACED.findall(text)
        return [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def encode(self, texts: list[str | None], lexicon: Lexicon) -> list[bytes]:
        """Packed ids of a few ``texts`` at a time."""
        split = [[(self.words(part) if s is None else [], s) for part, s in self.parts(text or "")] for text in texts]
        distinct = list({w for parts in split for words, _ in parts for w in words})
        known = lexicon.packed_ids(lexicon.ranks([w.encode() for w in distinct])) if len(lexicon.keys) else [b""] * len(distinct)
        found = {w: ids or self.merged[w] for w, ids in zip(distinct, known)}
        self.merged.forget()
        return [
            b"".join(b"".join(map(found.__getitem__, words)) if s is None else s.to_bytes(4, "little") for words, s in parts)
            for parts in split
        ]

    def decode(self, ids: bytes) -> str:
        """The text of packed ``ids``; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load(path: str) -> Bpe:
    return Bpe(path)


@lru_cache(maxsize=2)
def _lexicon(name: str) -> Lexicon:
    return Lexicon(SparkFiles.get(name))


def word_counts(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """(word, n) over all texts, counted per batch before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(path)
        for batch in batches:
            seen: Counter = Counter()
            for value in batch.column(0):
                for part, special in bpe.parts(value.as_py() or ""):
                    if special is None:
                        seen.update(bpe.words(part))
            yield pa.RecordBatch.from_pydict({"word": list(seen), "n": list(seen.values())}, schema)

    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])
    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def ship_lexicon(docs: DataFrame, path: str, text: str = "text", size: int = FREQUENT_WORDS) -> str:
    """Compile the ``size`` most frequent words and give the file to all executors; its name."""
    short = word_counts(docs, path, text).where(F.octet_length("word") <= LONGEST_WORD)
    top = short.orderBy(F.desc("n"), "word").limit(size).collect()
    merged, name = load(path).merged, f"lexicon-{uuid.uuid4().hex}.npy"
    file = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="lexicon-")), name)
    compile_lexicon({r["word"].encode(): np.frombuffer(merged[r["word"]], "<u4").tolist() for r in top}, file)
    docs.sparkSession.sparkContext.addFile(file)
    return name


def slices(texts: pa.Array, size: int = SLICE_CHARS) -> Iterator[list[str | None]]:
    """``texts`` in order, as few at a time as hold about ``size`` characters."""
    some, held = [], 0
    for value in texts:
        text = value.as_py()
        some.append(text)
        held += len(text or "")
        if held >= size:
            yield some
            some, held = [], 0
    if some:
        yield some


def coder(path: str, lexicon: str):
    """A column function from text to its packed ids and the text decoded from them.

    One worker does both, and hands on a slice before it starts the next.
    """

    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe, known = load(path), _lexicon(lexicon)
        for texts in batches:
            for some in slices(texts):
                ids = bpe.encode(some, known)
                columns = [pa.array(ids, pa.binary()), pa.array(map(bpe.decode, ids), pa.string())]
                yield pa.StructArray.from_arrays(columns, ["ids", "decoded"])

    return F.arrow_udf(code, "ids binary, decoded string").asNondeterministic()  # else Spark runs it again for every column made from it


def encode_documents(docs: DataFrame, path: str, text: str = "text", size: int = FREQUENT_WORDS) -> DataFrame:
    """``docs`` with ``ids`` (packed) and ``decoded`` (the text made from these ids) in place of earlier such columns."""
    coded = docs.withColumn("_coded", coder(path, ship_lexicon(docs, path, text, size))(F.col(text)))
    return coded.withColumn("ids", F.col("_coded.ids")).withColumn("decoded", F.col("_coded.decoded")).drop("_coded")
