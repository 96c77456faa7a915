"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from martlet.session import fresh_path


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared working folder and read back.

    Later steps start from these files, so a lost executor repeats one step
    and not everything before it.
    """
    path = fresh_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; ``folder`` defaults to the TOKENIZER_DIR variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
