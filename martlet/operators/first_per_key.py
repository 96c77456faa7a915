"""Keep one row per key, chosen by an ordering, with partial aggregation.

``min(struct(order..., payload...))`` picks the row smallest in the order and
carries its other columns along. Unlike ``row_number()`` over a window this
aggregates map-side first, so a key holding a large share of the rows costs
one small partial result per task instead of one huge sorted group.
Struct comparison puts null fields first; ``nulls_last`` wraps a column so that
its nulls sort after every value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nulls_last(c: Column | str) -> Column:
    """An ordering field that sorts nulls after values."""
    c = F.col(c) if isinstance(c, str) else c
    return F.struct(c.isNull(), c)


def first_per_key(
    df: DataFrame,
    keys: list[str],
    order: list[Column | str],
    payload: list[str] | None = None,
    largest: bool = False,
) -> DataFrame:
    """One row per ``keys``: the row smallest (or largest) in ``order``.

    Returns ``keys`` followed by ``payload`` (default: every other column).
    Columns named in ``order`` are returned through the payload.
    """
    if payload is None:
        payload = [c for c in df.columns if c not in keys]
    fields = [
        (F.col(o) if isinstance(o, str) else o).alias(f"_o{i}") for i, o in enumerate(order)
    ] + [F.col(p).alias(f"_p{i}") for i, p in enumerate(payload)]
    pick = F.max if largest else F.min
    best = df.groupBy(*keys).agg(pick(F.struct(*fields)).alias("_best"))
    return best.select(
        *keys, *[F.col(f"_best._p{i}").alias(p) for i, p in enumerate(payload)]
    )
