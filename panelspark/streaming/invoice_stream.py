"""Incremental typed ingest of invoice export files.

Municipal purchasing exports arrive as files over time.  This job applies the
same typed, audited transform as the batch ingest (positional names, parsed
amounts with a status, casts that fail to null) to each new file and appends
the rows to a Parquet table.  The transform is stateless, so the query runs in
append mode; the checkpoint and Spark's file sink make each file land exactly
once, also across restarts after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from panelspark.operators.reshape import rename_by_position
from panelspark.plans.invoices import EXPORT_COLUMNS, typed_invoices
from panelspark.session import stage_path


def invoice_files(spark: SparkSession, source_dir: str, schema: StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw invoice lines from the Parquet exports in ``source_dir``, columns named by position.

    A file counts as new whatever its date, so exports may be copied in years late."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return rename_by_position(reader.parquet(source_dir), EXPORT_COLUMNS)


def export_files(spark: SparkSession, tables_dir: str) -> tuple[str, StructType]:
    """Pattern of the invoice exports in a tables folder, one file or many, and their schema."""
    files = f"{tables_dir.rstrip('/')}/staffing_invoices*.parquet"
    return files, spark.read.parquet(files).schema


def typed_invoice_stream(spark: SparkSession, source_dir: str, schema: StructType,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of typed invoice lines from Parquet exports in ``source_dir``."""
    return typed_invoices(invoice_files(spark, source_dir, schema, max_files_per_trigger))


def start_invoice_ingest(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str,
                         schema: StructType, available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    """Start the ingest; ``available_now`` processes every file present and stops,
    otherwise the query polls every ``processing_time``."""
    writer = (
        typed_invoice_stream(spark, source_dir, schema)
        .writeStream.format("parquet")
        .option("path", target_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


# ---------------------------------------------------------------- jobs


def invoice_ingest_incremental_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed lines of all exports so far; a later run appends only the files that are new."""
    source, schema = export_files(spark, tables_dir)
    table = stage_path(spark, tables_dir, "invoice_ingest_incremental", "invoices_typed")
    start_invoice_ingest(spark, source, table, f"{table}-checkpoint", schema).awaitTermination()
    return spark.read.schema(typed_invoice_stream(spark, source, schema).schema).parquet(table)
