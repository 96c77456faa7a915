"""Language identification by compression.

Each language has a zstandard dictionary of raw training text. A text is
compressed with every dictionary, in chunks so that later parts of a long text
are still compared with the dictionary and not with the text's own beginning,
and the language whose dictionary makes it smallest wins.

Null texts and texts without a letter are ``und`` with score 0. The score is
the winner's share when every byte saved over the others counts twofold, so
equally good languages share it; ties go to the first name. ``accepted`` is
false for ``und``, where the score is under ``min_score``, and where another
language makes the text hardly larger, in proportion to its size.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_DOCS = 1024  # training documents per language
DICTIONARY_BYTES = 1 << 17
CHUNK_BYTES = 2048
UNDETERMINED = "und"
MARGIN = 0.01  # by how much the second-best language must be larger to leave no doubt


def sample_training_text(training: DataFrame, docs_per_language: int = SAMPLE_DOCS) -> dict[str, bytes]:
    """Dictionary content per language from (doc_id, text, lang): one document from each of many hash buckets."""
    drawn = F.xxhash64(F.lit("language"), F.col("doc_id"))
    picked = (
        training.where("lang is not null and text is not null")
        .groupBy("lang", F.pmod(drawn, F.lit(docs_per_language)))
        .agg(F.min(F.struct(drawn, "doc_id")).alias("first"))
        .select("lang", F.col("first.doc_id").alias("doc_id"))
    )
    each = 4 * DICTIONARY_BYTES // docs_per_language
    place = 1 + F.pmod(drawn, F.greatest(F.length("text") - each, F.lit(0)) + 1)  # a stretch from anywhere in the text
    rows = (
        training.join(F.broadcast(picked), ["lang", "doc_id"])
        .select("lang", drawn.alias("drawn"), F.substring("text", place.cast("int"), F.lit(each)).alias("text"))
        .orderBy("lang", "drawn", "text").collect()
    )
    content: dict[str, bytes] = {}
    for row in rows:
        content[row["lang"]] = (content.get(row["lang"], b"") + row["text"].lower().encode() + b"\n")[:DICTIONARY_BYTES]
    return content


@lru_cache(maxsize=1)
def _compressors(content: tuple[tuple[str, bytes], ...]):
    import zstandard

    options = {"level": 3, "write_content_size": False, "write_checksum": False, "write_dict_id": False}
    made = []
    for _, raw in content:
        dictionary = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=3)
        made.append(zstandard.ZstdCompressor(dict_data=dictionary, **options).compress)
    return made


def predict(docs: DataFrame, content: dict[str, bytes], min_score: float = 0.6, text: str = "text", margin: float = MARGIN) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``accepted``."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(sorted(content.items())))

    @F.pandas_udf("lang_pred string, score double, margin double")
    def classify(texts: pd.Series) -> pd.DataFrame:
        compressors, names, rows = _compressors(shared.value), [name for name, _ in shared.value], []
        for value in texts:
            if not value or not names or not any(map(str.isalpha, value)):
                rows.append((UNDETERMINED, 0.0, 0.0))
                continue
            raw = value.lower().encode()
            chunks = [raw[i : i + CHUNK_BYTES] for i in range(0, len(raw), CHUNK_BYTES)]
            sizes = [sum(len(compress(chunk)) for chunk in chunks) for compress in compressors]
            least, *others = sorted(sizes)
            score = 1 / sum(2.0 ** max(least - size, -60) for size in sizes)
            rows.append((names[sizes.index(least)], score, others[0] / least - 1 if others else 1.0))
        return pd.DataFrame(rows, columns=["lang_pred", "score", "margin"])

    return docs.withColumn("_language", classify(F.col(text))).select(
        *[c for c in docs.columns if c not in ("lang_pred", "score", "accepted")],
        "_language.lang_pred", "_language.score",
        (
            (F.col("_language.lang_pred") != UNDETERMINED) & (F.col("_language.score") >= min_score)
            & (F.col("_language.margin") >= margin)
        ).alias("accepted"),
    )
