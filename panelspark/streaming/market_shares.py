"""A market-share table kept right while invoice exports arrive.

New lines change the total, and so every share, of their municipality and year
only.  Each batch of new files therefore adds its revenue to what is stored for
the municipality-years that it touches and writes those anew; all others keep
their rows.

Layout of a table folder: ``shares/base=<b>/batch=<n>`` holds what batch ``n``
wrote, and ``commits`` names the batches that are complete.  Readers take each
municipality-year from its latest complete batch.  Every ``FULL_EVERY`` batches
the whole table is written, so readers never open more folders than that.  A
batch that is run again after a failure starts from the batches before it and
replaces its own folder, so no line is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelspark.functions.numbers import money_sum
from panelspark.plans.invoices import MARKET_SHARE_COLUMNS, revenue_by, shares_within, staffing_lines
from panelspark.session import stage_path
from panelspark.streaming.invoice_stream import export_files, invoice_files

FULL_EVERY = 100
_SHARES = "name string, year int, municipality string, revenue double, total_revenue double, market_share double"
_COMMITS = "base bigint, batch bigint"


def stored_shares(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """Rows of the share table as the latest complete batch left it, or as it was ``before`` a batch."""
    commits = spark.read.schema(_COMMITS).parquet(f"{table}/commits")
    if before is not None:
        commits = commits.where(F.col("batch") < before)
    latest = commits.agg(F.max("base")).first()[0]
    if latest is None:
        return spark.createDataFrame([], _SHARES)
    # at most FULL_EVERY batches share a base
    batches = [r[0] for r in commits.where(F.col("base") == latest).select("batch").distinct().collect()]
    root = f"{table}/shares/base={latest}"
    rows = spark.read.schema(f"{_SHARES}, batch bigint").option("basePath", root).parquet(*[f"{root}/batch={n}" for n in batches])
    newest = F.max("batch").over(Window.partitionBy("year", "municipality"))
    return rows.withColumn("_newest", newest).where(F.col("batch") == F.col("_newest")).select(*MARKET_SHARE_COLUMNS)


def add_lines(lines: DataFrame, batch: int, table: str) -> None:
    """Bring the share table up to date with the invoice ``lines`` of one batch."""
    spark = lines.sparkSession
    key = ["name", "year", "municipality"]
    base = batch - batch % FULL_EVERY
    added = revenue_by(staffing_lines(lines), key).persist()
    stored = stored_shares(spark, table, before=batch).select(*key, "revenue")
    if batch != base:
        touched = added.select(F.col("year").alias("_year"), F.col("municipality").alias("_municipality")).distinct()
        same = F.col("year").eqNullSafe(F.col("_year")) & F.col("municipality").eqNullSafe(F.col("_municipality"))
        stored = stored.join(touched, same, "left_semi")
    revenue = stored.union(added).groupBy(*key).agg(money_sum("revenue").alias("revenue"))
    shares = shares_within(revenue, ["year", "municipality"], "total_revenue", "market_share", 4)
    shares.select(*MARKET_SHARE_COLUMNS).write.mode("overwrite").parquet(f"{table}/shares/base={base}/batch={batch}")
    spark.createDataFrame([(base, batch)], _COMMITS).coalesce(1).write.mode("append").parquet(f"{table}/commits")
    added.unpersist()


def keep_market_shares(spark: SparkSession, source_dir: str, table: str, schema: StructType,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in every export file in ``source_dir`` that ``table`` doesn't know yet, and return its rows."""
    spark.createDataFrame([], _COMMITS).write.mode("ignore").parquet(f"{table}/commits")
    query = (invoice_files(spark, source_dir, schema, max_files_per_trigger).writeStream
             .foreachBatch(lambda lines, batch: add_lines(lines, batch, table))
             .option("checkpointLocation", f"{table}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return stored_shares(spark, table)


# ---------------------------------------------------------------- jobs


def market_share_upkeep_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share table of all exports so far; a later run takes in only the files that are new."""
    source, schema = export_files(spark, tables_dir)
    return keep_market_shares(spark, source, stage_path(spark, tables_dir, "market_share_upkeep", "market_share"), schema)
