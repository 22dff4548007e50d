"""Supplier loyalty panels: an entity-by-year panel of supplier count, revenue,
population, share turnover and loyalty, densified on the population spine.

Plan shape.  Share lines are deduplicated with a partial-aggregating
keep-first, then the kept lines and the population spine are each
hash-partitioned on the municipality key once.  Every later step - the
year-on-year share comparison, the per-year totals, the spine join and the lag
features - groups or windows on that key (plus year), so Spark plans no further
exchange.  The spine join is written as a union of spine rows and feature rows
followed by a window over (key, year): a left join on (key, year) would demand
a fresh exchange of both sides on both columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions.shares import clamp01, finite, ratio_if_positive
from panelspark.functions.text import key_upper_trim
from panelspark.operators.panel import entity_window, first_difference, lag1, masked_by_activity
from panelspark.plans.invoices import load_invoices, market_share, spend_per_capita, staffing_lines
from panelspark.plans.population import keyed_population, load_population_long, population_long
from panelspark.plans.shares import keep_first, keyed_share_lines, line_share, load_shares, SHARE_LINE_COLUMNS
from panelspark.session import stage_path
from panelspark.sources.csv import read_population_csv, read_share_csv
from panelspark.sources.tables import save_and_reload

KEY = "municipality_key"

PANEL_COLUMNS = (
    "municipality", "year", "num_suppliers", "total_revenue", "inhabitants", "tvd", "loyalty",
    "active", "active_lag", "loyalty_adj", "delta_num_suppliers", "revenue_per_capita",
    "log_num_suppliers",
)


def yearly_features(kept: DataFrame) -> DataFrame:
    """Per (key, year) with lines in that year or the year before.

    ``kept`` holds one row per (key, year, name) with ``share`` and
    ``total_revenue``.  Each line is counted in its own year (+share) and in
    the next (-share); per supplier the two sides give ``share(t) -
    share(t-1)`` with absent sides 0, and per key-year the half sum of absolute
    changes is the total variation distance.
    """
    share = F.coalesce(F.col("share"), F.lit(0.0))
    sides = F.array(
        F.struct(F.col("year").alias("y"), share.alias("t"), F.lit(0.0).alias("tm1"),
                 F.lit(1).alias("here"), finite(F.col("total_revenue")).alias("total")),
        F.struct((F.col("year") + 1).alias("y"), F.lit(0.0).alias("t"), share.alias("tm1"),
                 F.lit(0).alias("here"), F.lit(None).cast("double").alias("total")),
    )
    exploded = kept.select(KEY, "name", F.explode(sides).alias("s")).select(
        KEY, "name", F.col("s.y").alias("year"), "s.t", "s.tm1", "s.here", "s.total"
    )
    per_supplier = exploded.groupBy(KEY, "year", "name").agg(
        F.sum("t").alias("t"), F.sum("tm1").alias("tm1"), F.max("here").alias("here"),
        F.max("total").alias("total"),
    )
    per_year = per_supplier.groupBy(KEY, "year").agg(
        F.sum("here").alias("_n"),
        F.max("total").alias("total_revenue"),
        (F.lit(0.5) * F.sum(F.abs(F.col("t") - F.col("tm1")))).alias("tvd"),
    )
    return per_year.select(
        KEY, "year",
        F.when(F.col("_n") > 0, F.col("_n")).alias("num_suppliers"),
        "total_revenue", "tvd", clamp01(F.lit(1.0) - F.col("tvd")).alias("loyalty"),
    )


def densify(features: DataFrame, population: DataFrame) -> DataFrame:
    """Population rows (key, year, inhabitants) with the features of their
    (key, year); spine rows are never dropped and keys off the spine vanish."""
    feature_cols = ["num_suppliers", "total_revenue", "tvd", "loyalty"]
    spine_rows = population.select(
        KEY, "year", "inhabitants", F.lit(True).alias("_spine"),
        *[F.lit(None).cast(t).alias(c) for c, t in
          zip(feature_cols, ["bigint", "double", "double", "double"])],
    )
    feature_rows = features.select(
        KEY, "year", F.lit(None).cast("int").alias("inhabitants"), F.lit(False).alias("_spine"),
        *[F.col(c) for c in feature_cols],
    )
    w = Window.partitionBy(KEY, "year")
    both = spine_rows.unionByName(feature_rows)
    return both.select(
        KEY, "year", "_spine", "inhabitants", *[F.max(c).over(w).alias(c) for c in feature_cols]
    ).where(F.col("_spine")).select(KEY, "year", *feature_cols[:2], "inhabitants", *feature_cols[2:])


def fill_and_mask(dense: DataFrame) -> DataFrame:
    """Fill absent counts and revenue with 0 and add the lag-based columns."""
    filled = dense.select(
        F.col(KEY).alias("municipality"), "year",
        F.coalesce(F.col("num_suppliers"), F.lit(0)).cast("int").alias("num_suppliers"),
        F.coalesce(finite(F.col("total_revenue")), F.lit(0.0)).alias("total_revenue"),
        "inhabitants", "tvd", "loyalty",
    ).withColumn("active", F.col("total_revenue") > 0)
    w = entity_window("municipality", "year")
    return filled.select(
        "municipality", "year", "num_suppliers", "total_revenue", "inhabitants", "tvd", "loyalty",
        "active",
        lag1("active", w).alias("active_lag"),
        masked_by_activity("loyalty", "active", w).alias("loyalty_adj"),
        first_difference("num_suppliers", w).cast("int").alias("delta_num_suppliers"),
        F.when(F.col("inhabitants") > 0, F.col("total_revenue") / F.col("inhabitants")).alias("revenue_per_capita"),
        F.log1p(F.col("num_suppliers").cast("double")).alias("log_num_suppliers"),
    )


def partitioned_population(long: DataFrame) -> DataFrame:
    return keyed_population(long).repartition(KEY)


def published_share_lines(raw: DataFrame) -> DataFrame:
    """Kept published lines (first in file order) with their resolved share,
    hash-partitioned on the municipality key.

    Keep-first runs before the repartition: its map-side partial minimum
    collapses repeated copies, so a municipality or a pile of copies holding a
    large part of all lines is reduced to one row per (key, year, supplier)
    before rows are gathered by key."""
    lines = keyed_share_lines(raw).select(KEY, "year", "name", *SHARE_LINE_COLUMNS)
    kept = keep_first(lines, [KEY, "year", "name"], [F.col("src_line")], SHARE_LINE_COLUMNS)
    return kept.select(KEY, "year", "name", line_share(kept).alias("share"), "total_revenue").repartition(KEY)


def invoice_share_lines(shares: DataFrame) -> DataFrame:
    """Market-share rows read as share lines, one per (year, key, name).

    The pick among rows whose names differ only in key spelling: smallest
    municipality text, then largest market share (nulls last), then smallest
    revenue.  The share is the clamped market share, else the clamped revenue
    ratio when the total is positive."""
    lines = shares.withColumn(KEY, key_upper_trim(F.col("municipality")))
    order: list[Column] = [
        F.col("municipality"), F.col("market_share").isNull(), -F.col("market_share"),
        F.col("revenue").isNull(), F.col("revenue"),
    ]
    kept = keep_first(lines, [KEY, "year", "name"], order, ["revenue", "total_revenue", "market_share"])
    share = F.coalesce(clamp01(F.col("market_share")), clamp01(ratio_if_positive("revenue", "total_revenue")))
    return kept.select(KEY, "year", "name", share.alias("share"), "total_revenue").repartition(KEY)


def panel_from_lines(kept: DataFrame, population_long: DataFrame) -> DataFrame:
    return fill_and_mask(densify(yearly_features(kept), partitioned_population(population_long)))


def panel_from_csv(spark: SparkSession, shares_path: str, population_path: str, null_text: str = "NA") -> DataFrame:
    """The loyalty panel of published shares and a wide population export, both comma CSV files."""
    return panel_from_lines(published_share_lines(read_share_csv(spark, shares_path, null_text)),
                            population_long(read_population_csv(spark, population_path, null_text)))


def analysis_sample(panel: DataFrame, min_obs: int = 2) -> DataFrame:
    """Rows with masked loyalty, for municipalities with at least ``min_obs`` of them."""
    n = F.count("loyalty_adj").over(Window.partitionBy("municipality"))
    return panel.withColumn("_n", n).where(F.col("loyalty_adj").isNotNull() & (F.col("_n") >= min_obs)).drop("_n")


def sample_municipalities(panel: DataFrame, min_obs: int = 2) -> DataFrame:
    return panel.groupBy("municipality").agg(F.count("loyalty_adj").alias("n_obs")).where(F.col("n_obs") >= min_obs)


# ---------------------------------------------------------------- jobs


def loyalty_panel_table(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    panel = panel_from_lines(published_share_lines(load_shares(spark, tables_dir)),
                             load_population_long(spark, tables_dir))
    return save_and_reload(panel, stage_path(spark, tables_dir, job, "loyalty_panel"))


def analysis_sample_table(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    panel = loyalty_panel_table(spark, tables_dir, job)
    return save_and_reload(analysis_sample(panel), stage_path(spark, tables_dir, job, "analysis_sample"))


def loyalty_panel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loyalty_panel_table(spark, tables_dir, "loyalty_panel")


def analysis_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis_sample_table(spark, tables_dir, "analysis_sample")


def sample_municipalities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    panel = panel_from_lines(published_share_lines(load_shares(spark, tables_dir)),
                             load_population_long(spark, tables_dir))
    return sample_municipalities(panel)


def densified_panel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    features = yearly_features(published_share_lines(load_shares(spark, tables_dir)))
    return densify(features, partitioned_population(load_population_long(spark, tables_dir)))


def loyalty_from_invoices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    shares = market_share(staffing_lines(load_invoices(spark, tables_dir)))
    panel = panel_from_lines(invoice_share_lines(shares), load_population_long(spark, tables_dir))
    return save_and_reload(panel, stage_path(spark, tables_dir, "loyalty_from_invoices", "loyalty_panel"))


def staffing_spend_per_capita_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = staffing_lines(load_invoices(spark, tables_dir))
    return spend_per_capita(lines, keyed_population(load_population_long(spark, tables_dir)))
