"""Best-fit packing of tokenized documents into sequences of fixed capacity.

The packing is planned over the histogram of lengths, not over documents: the
plan says which bins take how many pieces of each length, and its size depends
on the capacity alone. Pieces are then ranked within their length and each
takes the slot planned for its rank.

Null and empty texts are documents of one token, the end id. An empty table
gives an empty result. Repeated rows are packed as often as they come.
"""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.llm.staging import staged
from martlet.llm.tokens import word_tokens

CAPACITY = 4096


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 1) -> DataFrame:
    """(doc_id, piece, start, length, ids) of ``docs`` (doc_id, text); only longer documents are cut."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = word_tokens(tokenizer), int(end_id).to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = tokens.encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc, piece, at // 4, len(part) // 4, part))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)] if rows
                else [pa.array([], kind) for kind in kinds],
                names=["doc_id", "piece", "start", "length", "ids"],
            )

    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def plan_bins(histogram: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Runs of planned slots: (length, first rank, pieces per bin, first bin, offset in the bin).

    Lengths are placed from long to short, each into the fullest bins that can
    take it. Bins with equal room are handled as one group. A length splits at
    most two groups, and what is left of a group's room at least halves with
    every length it takes, so the number of runs is bounded by the capacity.
    """
    runs, groups, bins = [], [], 0  # groups: (room, first bin, bins), sorted by room
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        at = next((i for i, group in enumerate(groups) if group[0] >= length), len(groups))
        fitting, groups = groups[at:], groups[:at]
        while left:
            if not fitting:  # open as many new bins as the rest needs
                fitting = [(capacity, bins, -(-left // (capacity // length)))]
                bins += fitting[0][2]
            room, first, count = fitting.pop(0)
            each = room // length
            full = min(count, left // each)
            for n, per_bin in ((full, each), (1, left - full * each if full < count else 0)):
                if n and per_bin:
                    runs.append((length, rank, per_bin, first, capacity - room))
                    insort(groups, (room - per_bin * length, first, n))
                    first, count, rank, left = first + n, count - n, rank + n * per_bin, left - n * per_bin
            if count:
                fitting.insert(0, (room, first, count))
        for group in fitting:
            insort(groups, group)
    return np.array(runs, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (with ``length`` from 1 to ``capacity``) plus ``sequence_id`` and ``offset``."""
    spark, columns = pieces.sparkSession, pieces.columns
    written = staged(pieces.withColumn("_block", F.spark_partition_id()), "pieces")
    # Ranks: within a written block and length, after those of earlier blocks.
    counts = written.groupBy("length", "_block").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    bases = staged(counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))), "ranks")
    histogram = {r[0]: r[1] for r in bases.groupBy("length").agg(F.sum("_n")).collect()}  # at most ``capacity`` rows
    runs = spark.sparkContext.broadcast(plan_bins(histogram, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def slot(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        plan = runs.value[np.lexsort((runs.value[:, 1], runs.value[:, 0]))]
        span = 1 << 44
        run = np.searchsorted(plan[:, 0] * span + plan[:, 1], length * span + rank, side="right") - 1
        _, first_rank, per_bin, first_bin, offset = plan[run].T
        nth = rank.to_numpy() - first_rank
        return pd.DataFrame(
            {"sequence_id": first_bin + nth // per_bin, "offset": offset + nth % per_bin * length.to_numpy()}
        )

    within = Window.partitionBy("_block", "length").orderBy(*[c for c in ("doc_id", "piece") if c in columns] or ["length"])
    ranked = written.withColumn("_rank", F.row_number().over(within) - 1).join(bases, ["_block", "length"])
    return ranked.withColumn("_slot", slot("length", F.col("_rank") + F.col("_before"))).select(
        *columns, "_slot.sequence_id", "_slot.offset"
    )
