"""Population: the wide inhabitants table, its long form, the panel spine,
the three key spellings and year-on-year growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.text import key_lower_squish, key_upper, key_upper_trim
from panelspark.operators.panel import entity_window, first_difference, lag1, relative_change
from panelspark.operators.reshape import unpivot_years
from panelspark.sources.tables import read_table


def population_long(wide: DataFrame, name_col: str = "municipality") -> DataFrame:
    """One row per (population row, year column); zeros and nulls kept."""
    return unpivot_years(wide.withColumnRenamed(name_col, "municipality"), ["municipality"], "inhabitants") \
        .withColumn("inhabitants", F.col("inhabitants").cast("int"))


def keyed_population(long: DataFrame) -> DataFrame:
    """``municipality_key, year, inhabitants`` with the upper-case trimmed key."""
    return long.select(key_upper_trim(F.col("municipality")).alias("municipality_key"), "year", "inhabitants")


def panel_spine(long: DataFrame) -> DataFrame:
    """Distinct (municipality_key, year) pairs, whatever the cell value."""
    return keyed_population(long).select("municipality_key", "year").distinct()


def name_keys(wide: DataFrame, name_col: str = "municipality") -> DataFrame:
    """The three join-key spellings of each name."""
    m = F.col(name_col)
    return wide.select(
        m.alias("municipality"), key_upper(m).alias("key_upper"),
        key_upper_trim(m).alias("key_upper_trim"), key_lower_squish(m).alias("key_lower_squish"),
    )


def growth(long: DataFrame) -> DataFrame:
    """Lag, difference and relative change of inhabitants within a municipality."""
    w = entity_window("municipality", "year")
    lagged = lag1("inhabitants", w)
    return long.select(
        "municipality", "year", "inhabitants",
        lagged.alias("inhabitants_lag1"),
        first_difference("inhabitants", w).alias("diff"),
        relative_change("inhabitants", lagged).alias("pct"),
    ).withColumn("abs_pct", F.abs("pct"))


def load_population_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return population_long(read_table(spark, tables_dir, "population_wide"))


# ---------------------------------------------------------------- jobs


def population_long_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_population_long(spark, tables_dir)


def panel_spine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel_spine(load_population_long(spark, tables_dir))


def normalize_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return name_keys(read_table(spark, tables_dir, "population_wide"))


def population_growth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return growth(load_population_long(spark, tables_dir))
