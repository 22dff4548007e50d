"""Parquet tables: the input folder layout and stage-table round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns that the jobs need from the tables whose headers are fixed.  Invoices are
# named by position, and the wide tables find their year columns from the headers.
INPUT_COLUMNS = {
    "supplier_shares": ("municipality", "year", "name", "revenue", "total_revenue", "market_share", "share_pct", "src_line"),
    "council_seats": ("election_year", "municipality_name", "party_code", "seats"),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; stops with an error when a column of ``INPUT_COLUMNS`` is missing."""
    table = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return table.select(*INPUT_COLUMNS[name]) if name in INPUT_COLUMNS else table


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet at ``path``, replacing any earlier copy."""
    df.write.mode("overwrite").parquet(path)


def save_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write a stage result, then read it back in a new plan.

    Reading back cuts the lineage: later stages start from the saved files, so
    a lost executor costs a re-read of one table rather than a recomputation of
    every upstream job.
    """
    write_table(df, path)
    # The schema is known, so the read skips the footer-reading inference job.
    return df.sparkSession.read.schema(df.schema).parquet(path)
