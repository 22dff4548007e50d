"""Wide indicator tables: health cost per inhabitant and net operating result.

Both come as one row per coded label (``'NNNN Name (note)'``) and one text
column per year.  Labels are split into code and name, cells are parsed with
native expressions into a value and a status, labels that share a name are
merged, and lag, change and volatility features are computed per name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.labels import clean_label, is_coded, label_code, label_name
from panelspark.functions.numbers import parse_accounting_number, parse_european_number
from panelspark.functions.text import key_lower_squish
from panelspark.operators.panel import entity_window, first_difference, lag1, relative_change, rolling_sd
from panelspark.operators.reshape import normalize_year_headers, unpivot_years, year_columns
from panelspark.session import stage_path
from panelspark.sources.tables import read_table, save_and_reload

Parser = Callable[[Column], tuple[Column, Column]]


def split_labels(wide: DataFrame, label_col: str = "municipality") -> DataFrame:
    """``label, code, name`` of the coded labels; totals without a code dropped."""
    cleaned = clean_label(F.col(label_col))
    return wide.where(is_coded(cleaned)).select(
        F.col(label_col).alias("label"), label_code(cleaned).alias("code"), label_name(cleaned).alias("name")
    )


def parsed_cells(wide: DataFrame, parser: Parser, label_col: str = "municipality",
                 extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per (label, year column), all labels: ``label, year, raw, value, status``
    (plus the ``extra`` columns computed on the wide row)."""
    ids = ["label", *(extra or {})]
    years = [c for c, _ in year_columns(wide)]
    cells = wide.select(F.col(label_col).alias("label"), *[e.alias(n) for n, e in (extra or {}).items()],
                        *[F.col(f"`{c}`").cast("string").alias(c) for c in years])
    long = unpivot_years(cells, ids, "raw")
    value, status = parser(F.col("raw"))
    return long.select(*ids, "year", "raw", value.alias("value"), status.alias("status"))


def coded_long(wide: DataFrame, parser: Parser, value_name: str, label_col: str = "municipality") -> DataFrame:
    """Parsed cells of coded labels with their code and name."""
    cleaned = clean_label(F.col(label_col))
    coded = wide.where(is_coded(cleaned))
    cells = parsed_cells(coded, parser, label_col,
                         {"code": label_code(cleaned), "name": label_name(cleaned)})
    return cells.select("label", "code", "name", "year", F.col("value").alias(value_name), "status")


def cost_long(wide: DataFrame) -> DataFrame:
    return coded_long(wide, parse_european_number, "cost")


def recoded_zero(value: str, zero_as: float | None = 1.0) -> Column:
    """``value`` with an exact 0 read as ``zero_as``; ``zero_as=None`` keeps zeros."""
    v = F.col(value)
    return v if zero_as is None else F.when(v == 0, F.lit(float(zero_as))).otherwise(v)


def result_long(wide: DataFrame, zero_as: float | None = 1.0) -> DataFrame:
    """Signed operating results; ``value_adj`` recodes an exact 0 before summing (:func:`recoded_zero`)."""
    return coded_long(wide, parse_accounting_number, "value").withColumn("value_adj", recoded_zero("value", zero_as))


def cost_by_name(long: DataFrame) -> DataFrame:
    """Sum per (name, year), null when every merged value is missing."""
    return long.groupBy("name", "year").agg(
        F.sum("cost").alias("total_cost"),
        F.count(F.lit(1)).alias("n_labels"),
        F.count("cost").alias("n_values"),
    )


def result_by_name(long: DataFrame) -> DataFrame:
    """Sum per (name, year), 0 when all missing, rounded half-even to 2 decimals, with surplus flags."""
    total = F.bround(F.coalesce(F.sum("value_adj"), F.lit(0.0)), 2)
    return long.groupBy("name", "year").agg(total.alias("total_value")).select(
        "name", "year", "total_value",
        (F.col("total_value") > 0).cast("int").alias("surplus"),
        (F.col("total_value") >= 0).cast("int").alias("surplus_ge0"),
    )


def cost_features(by_name: DataFrame) -> DataFrame:
    """Lag, difference, relative and absolute change and 3-row volatility per name."""
    w = entity_window("name", "year")
    lagged = lag1("total_cost", w)
    return by_name.select(
        F.col("name").alias("mun_name"), "year", "total_cost",
        lagged.alias("total_cost_lag1"),
        first_difference("total_cost", w).alias("hcpi_diff"),
        relative_change("total_cost", lagged).alias("hcpi_pct"),
        rolling_sd("total_cost", w, 3).alias("hcpi_vol3"),
        key_lower_squish(F.col("name")).alias("mun_key"),
    ).withColumn("hcpi_change", F.abs("hcpi_pct"))


def surplus_features(by_name: DataFrame) -> DataFrame:
    """Surplus flags and the previous row's surplus per name."""
    w = entity_window("name", "year")
    return by_name.select(
        F.col("name").alias("mun_name"), "year", "total_value", "surplus", "surplus_ge0",
        lag1("surplus", w).alias("surplus_lag1"),
        key_lower_squish(F.col("name")).alias("mun_key"),
    )


def parse_audit(cost_cells: DataFrame, result_cells: DataFrame) -> DataFrame:
    """Cells and distinct labels per (source, year, status)."""
    both = cost_cells.select(F.lit("health_cost").alias("source"), "label", "year", "status").unionByName(
        result_cells.select(F.lit("operating_result").alias("source"), "label", "year", "status"))
    return both.groupBy("source", "year", "status").agg(
        F.count(F.lit(1)).alias("n_cells"), F.count_distinct("label").alias("n_labels"))


def load_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "health_cost_wide")


def load_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "operating_results_wide")


def cost_features_of(wide: DataFrame) -> DataFrame:
    """Cost features from the wide table.  Cells are partitioned by name once:
    the per-(name, year) sum and the per-name window then need no further
    exchange.  A name-year holds one row per label that carries the name, so
    map-side partial sums would not reduce anything."""
    return cost_features(cost_by_name(cost_long(wide).repartition("name")))


def surplus_features_of(wide: DataFrame) -> DataFrame:
    """Surplus features, partitioned by name once as in :func:`cost_features_of`."""
    return surplus_features(result_by_name(result_long(wide).repartition("name")))


def cost_features_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost_features_of(load_cost(spark, tables_dir))


def surplus_features_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return surplus_features_of(load_result(spark, tables_dir))


# ---------------------------------------------------------------- jobs


def normalize_year_headers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_year_headers(load_cost(spark, tables_dir))


def split_coded_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_labels(load_cost(spark, tables_dir))


def clean_european_numbers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_cells(load_cost(spark, tables_dir), parse_european_number)


def clean_accounting_numbers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_cells(load_result(spark, tables_dir), parse_accounting_number)


def cost_long_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost_long(load_cost(spark, tables_dir))


def result_long_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return result_long(load_result(spark, tables_dir))


def cost_by_name_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost_by_name(cost_long(load_cost(spark, tables_dir)))


def result_by_name_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return result_by_name(result_long(load_result(spark, tables_dir)))


def cost_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return save_and_reload(cost_features_frame(spark, tables_dir),
                           stage_path(spark, tables_dir, "cost_features", "cost_features"))


def surplus_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return save_and_reload(surplus_features_frame(spark, tables_dir),
                           stage_path(spark, tables_dir, "surplus_features", "surplus_features"))


def indicator_parse_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_audit(parsed_cells(load_cost(spark, tables_dir), parse_european_number),
                       parsed_cells(load_result(spark, tables_dir), parse_accounting_number))
