"""Published supplier shares: keep-first deduplication, share resolution and
the per-municipality-year statistics built on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.shares import finite, raw_share, resolved_share
from panelspark.functions.text import key_upper_trim
from panelspark.operators.turnover import align_previous_period, entries_exits, share_turnover, switches
from panelspark.sources.tables import read_table

SHARE_LINE_COLUMNS = ("municipality", "revenue", "total_revenue", "market_share", "share_pct", "src_line")


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column], payload: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row that is smallest by ``order``.

    Written as ``min(struct(order..., payload...))`` so the pick has map-side
    partial minimums - a heavily repeated key is reduced before the shuffle,
    unlike in a window, which moves all of its rows to one task.
    """
    picked = F.min(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(p) for p in payload]))
    return df.groupBy(*keys).agg(picked.alias("_first")).select(*keys, *[F.col(f"_first.{p}").alias(p) for p in payload])


def keyed_share_lines(raw: DataFrame) -> DataFrame:
    """Share lines with ``municipality_key`` = upper case, trimmed of Unicode white space."""
    return raw.withColumn("municipality_key", key_upper_trim(F.col("municipality")))


def dedupe_keep_first(raw: DataFrame) -> DataFrame:
    """Per (year, key, name) the line with the smallest ``src_line``; repeats dropped, not summed."""
    kept = keep_first(keyed_share_lines(raw), ["municipality_key", "year", "name"], [F.col("src_line")],
                      SHARE_LINE_COLUMNS)
    return kept.select("municipality_key", "year", "name", *SHARE_LINE_COLUMNS)


def line_share(df: DataFrame) -> Column:
    return resolved_share("market_share", "revenue", "total_revenue", "share_pct")


def resolve_share(raw: DataFrame) -> DataFrame:
    raw_value = raw_share("market_share", "revenue", "total_revenue", "share_pct")
    return raw.select("src_line", raw_value.alias("share_raw"), line_share(raw).alias("share"))


def resolved_shares(kept: DataFrame) -> DataFrame:
    return kept.select("municipality_key", "year", "name", line_share(kept).alias("share"))


def count_distinct_suppliers(kept: DataFrame) -> DataFrame:
    """Distinct names per (key, year).  ``kept`` holds one line per (key, year,
    name), so a row count is the exact distinct count, a null name included."""
    return kept.groupBy("municipality_key", "year").agg(F.count(F.lit(1)).alias("num_suppliers"))


def finite_max(kept: DataFrame) -> DataFrame:
    """Largest non-null, finite ``total_revenue`` per (key, year)."""
    return kept.groupBy("municipality_key", "year").agg(F.max(finite(F.col("total_revenue"))).alias("total_revenue"))


def supplier_switches(kept: DataFrame) -> DataFrame:
    """Per year and pair of suppliers, the market share and revenue that moved from one to the other.

    ``moved_share`` adds up municipal markets, so 1 is one whole market;
    ``moved_revenue`` weighs each by that market's total revenue, 0 if unknown."""
    aligned = align_previous_period(resolved_shares(kept), ["municipality_key"], "year", "name", "share")
    moved = switches(aligned, ["municipality_key"], "year", "name").join(finite_max(kept), ["municipality_key", "year"], "left")
    return moved.groupBy("year", F.col("from_item").alias("from_supplier"), F.col("to_item").alias("to_supplier")).agg(
        F.count(F.lit(1)).alias("num_municipalities"), F.sum("moved").alias("moved_share"),
        F.sum(F.col("moved") * F.coalesce("total_revenue", F.lit(0.0))).alias("moved_revenue"))


def load_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "supplier_shares")


# ---------------------------------------------------------------- jobs


def dedupe_keep_first_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_keep_first(load_shares(spark, tables_dir))


def resolve_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resolve_share(load_shares(spark, tables_dir))


def resolved_shares_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resolved_shares(dedupe_keep_first(load_shares(spark, tables_dir)))


def align_previous_period_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    shares = resolved_shares(dedupe_keep_first(load_shares(spark, tables_dir)))
    return align_previous_period(shares, ["municipality_key"], "year", "name", "share")


def share_turnover_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    shares = resolved_shares(dedupe_keep_first(load_shares(spark, tables_dir)))
    aligned = align_previous_period(shares, ["municipality_key"], "year", "name", "share")
    return share_turnover(aligned, ["municipality_key"], "year")


def count_distinct_suppliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_distinct_suppliers(dedupe_keep_first(load_shares(spark, tables_dir)))


def finite_max_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return finite_max(dedupe_keep_first(load_shares(spark, tables_dir)))


def supplier_entries_exits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = dedupe_keep_first(load_shares(spark, tables_dir))
    return entries_exits(kept, ["municipality_key"], "year", "name")


def supplier_switches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return supplier_switches(dedupe_keep_first(load_shares(spark, tables_dir)))
