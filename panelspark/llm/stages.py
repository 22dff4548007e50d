"""Stage tables of one run, and the document columns that operators read."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, functions as F

from panelspark.session import shared_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Every call takes a folder of its own, so runs never disturb each other and
    a lost executor costs a re-read instead of a recomputation."""
    path = f"{shared_dir(df.sparkSession)}/panelspark/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))
