"""The regression table keyed by full municipality names.

Several municipalities can share a name; the population list then tells them
apart by a county in parentheses.  Cost and result labels carry that county too,
along with notes of their own, such as ``'0101 Beta (North) (-2019)'``.  Cutting
all parentheses off would merge such municipalities or lose them.  Here a label
belongs to the longest population name that it begins with, so each keeps its
own cost and result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.numbers import parse_accounting_number, parse_european_number
from panelspark.functions.text import key_lower_squish, trim_unicode
from panelspark.plans.indicators import (cost_by_name, cost_features, load_cost, load_result, parsed_cells, recoded_zero,
                                         result_by_name, surplus_features)
from panelspark.plans.loyalty import analysis_sample, panel_from_lines, published_share_lines
from panelspark.plans.population import load_population_long
from panelspark.plans.shares import load_shares
from panelspark.plans.study import model_table
from panelspark.session import stage_path
from panelspark.sources.tables import read_table, save_and_reload


def cuts(text: Column) -> Column:
    """``text`` whole and cut before each of its ``(``, as an array; white space at the cuts is trimmed."""
    parts = F.split(text, r"\(")
    return F.transform(F.sequence(F.lit(1), F.size(parts)),
                       lambda n: trim_unicode(F.array_join(F.slice(parts, 1, n), "(")))


def label_owners(labels: DataFrame, population: DataFrame) -> DataFrame:
    """``label, name``: the population name that each coded label belongs to, lower case and squished.

    Labels without a leading four-digit code, and those of no population name, are
    left out."""
    compared = key_lower_squish(F.col("municipality"))
    coded = labels.select(F.col("municipality").alias("label"), compared.alias("text")).where(
        F.col("text").rlike("^[0-9]{4}")).distinct()
    candidates = coded.select("label", F.explode(cuts(F.regexp_replace("text", "^[0-9]{4} ?", ""))).alias("name"))
    names = population.select(compared.alias("name")).distinct()
    return candidates.join(names, "name").groupBy("label").agg(F.max_by("name", F.length("name")).alias("name"))


def cells_by_full_name(wide: DataFrame, population: DataFrame, parser) -> DataFrame:
    """``name, year, value`` for every year cell of the labels in :func:`label_owners`, dealt by name."""
    owned = wide.join(label_owners(wide, population).withColumnRenamed("label", "municipality"), "municipality")
    return parsed_cells(owned, parser, extra={"name": F.col("name")}).select("name", "year", "value").repartition("name")


def model_table_full_names(sample: DataFrame, cost: DataFrame, result: DataFrame, population: DataFrame) -> DataFrame:
    """The regression table of ``study.model_table`` with cost and result found by full name.

    ``cost``, ``result`` and ``population`` are the wide tables.  Every sample row
    whose name and year have a cost change gives one row."""
    costs = cells_by_full_name(cost, population, parse_european_number).withColumnRenamed("value", "cost")
    results = cells_by_full_name(result, population, parse_accounting_number).withColumn("value_adj", recoded_zero("value"))
    return model_table(sample, surplus_features(result_by_name(results)), cost_features(cost_by_name(costs)))


# ---------------------------------------------------------------- jobs


def model_table_full_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table written to its stage folder and read back."""
    sample = analysis_sample(panel_from_lines(published_share_lines(load_shares(spark, tables_dir)),
                                              load_population_long(spark, tables_dir)))
    table = model_table_full_names(sample, load_cost(spark, tables_dir), load_result(spark, tables_dir),
                                   read_table(spark, tables_dir, "population_wide"))
    return save_and_reload(table, stage_path(spark, tables_dir, "model_table_full_names", "model_table"))
