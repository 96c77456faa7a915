"""Token ids as ORC files in document order, readable by stripe and by document id.

Documents are sorted by id across the files, so row-index statistics and
Bloom filters on ``doc_id`` let readers skip stripes; ids are integer arrays,
which ORC stores run-length encoded. Every row keeps its place within its
file's block, and a small aggregate turns that into the place in the whole
corpus, so no task sees more than its own block.

Every document gets at least its end id: null and empty texts have length 1.
Rows that repeat a document id are written as often as they come, in any order
among themselves; ids must not be null.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.tokens import word_tokens
from martlet.session import shuffle_partitions

ROW = "doc_id long, block long, place long, n_tokens long, ids array<int>"
ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(64 << 20),
}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Encode ``docs`` (doc_id, text) and write them to the new folder ``path`` by ascending doc_id."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, block, place = word_tokens(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            packed = [tokens.encode(text.as_py()) for text in batch.column("text")]
            end = int(end_id).to_bytes(4, "little")
            sizes = [len(ids) // 4 + 1 for ids in packed]
            places = [place, *accumulate(sizes, initial=place)][1:]
            place = places.pop()
            offsets = np.cumsum([0, *sizes]).astype(np.int32)
            flat = np.frombuffer(b"".join(x for ids in packed for x in (ids, end)), "<i4")
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([block] * len(sizes), pa.int64()),
                    pa.array(places, pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)),
                ],
                names=["doc_id", "block", "place", "n_tokens", "ids"],
            )

    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(shuffle_partitions(docs.sparkSession), "doc_id")
        .sortWithinPartitions("doc_id")
    )
    ordered.mapInArrow(encode, ROW).write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document; ``start`` counts the ids of all documents before it."""
    rows = spark.read.schema(ROW).orc(path)
    # One number per written block reaches the driver.
    sizes = sorted(tuple(r) for r in rows.groupBy("block").agg(F.sum("n_tokens")).collect())
    starts = accumulate((n for _, n in sizes), initial=0)
    blocks = spark.createDataFrame([(b, s) for (b, _), s in zip(sizes, starts)], "block long, before long")
    return rows.join(F.broadcast(blocks), "block").select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids"
    )


def packed_ids(column: str):
    """A column of id arrays as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("binary")
    def pack(ids: pa.Array) -> pa.Array:
        ends = (4 * (ids.offsets.to_numpy() - ids.offsets[0].as_py())).astype(np.int32)
        values = np.ascontiguousarray(ids.flatten().to_numpy(zero_copy_only=False), "<i4")
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends), pa.py_buffer(values)])

    return pack(F.col(column))
