"""Further fits of the study: errors clustered by municipality, bootstrap
intervals, the persistence of loyalty, and revenue with free levels for every
supplier and municipality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.models.bootstrap import REPLICATES, entity_rows, fits, intervals, replicate_estimates
from panelspark.models.clustered import clustered_fit
from panelspark.models.dynamic import difference_gmm
from panelspark.models.two_way import two_way_fit
from panelspark.plans.comparisons import KEY, keyed_lines
from panelspark.plans.invoices import load_invoices, revenue_by, staffing_lines
from panelspark.plans.study import (COEF_SCHEMA, ENTITY, REGRESSORS, RESPONSE, build_model_table, coefficient_frame,
                                    fit_sample, moments, with_year_indicators)
from panelspark.session import stage_path
from panelspark.sources.tables import save_and_reload


def clustered_estimates(sample: DataFrame) -> DataFrame:
    """Both within fits with standard errors that allow correlation among a municipality's years."""
    by_year, years = with_year_indicators(sample)
    rows = [(model, *row) for model, data, terms in (("within", sample, REGRESSORS), ("within_year", by_year, [*REGRESSORS, *years]))
            for row in clustered_fit(data, ENTITY, RESPONSE, terms).coefficient_rows()]
    schema = "model string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in COEF_SCHEMA)
    return sample.sparkSession.createDataFrame(rows, schema)


def bootstrap_estimates(sample: DataFrame, replicates: int = REPLICATES, seed: int = 1) -> DataFrame:
    """Estimates of the within and random-effects fits with intervals from redrawn municipalities."""
    found = [(model, term, value) for model, term, value in fits(moments(sample, REGRESSORS))]
    estimates = sample.sparkSession.createDataFrame(found, "model string, term string, estimate double")
    redrawn = intervals(replicate_estimates(sample, ENTITY, RESPONSE, REGRESSORS, replicates, seed))
    return estimates.join(redrawn, ["model", "term"]).select(
        "model", "term", "estimate", "num_replicates", "std_error", "ci_low", "ci_high")


def dynamic_panel(sample: DataFrame) -> DataFrame:
    """Masked loyalty on last year's loyalty and the study's regressors."""
    fit = difference_gmm(sample, ENTITY, "year", RESPONSE, REGRESSORS)
    return sample.sparkSession.createDataFrame(
        fit.rows(), "term string, estimate double, std_error double, z_value double, p_value double")


def supplier_relations(lines: DataFrame) -> DataFrame:
    """Revenue above 0 per supplier, municipality and year, as logarithm, with the years they had before."""
    revenue = revenue_by(keyed_lines(lines), [KEY, "year", "org_number"]).where("revenue > 0 AND year IS NOT NULL")
    before = F.row_number().over(Window.partitionBy(KEY, "org_number").orderBy("year")) - 1
    suppliers = F.count(F.lit(1)).over(Window.partitionBy(KEY, "year"))
    return revenue.select("org_number", KEY, "year", F.log("revenue").alias("log_revenue"),
                          before.cast("double").alias("prior_years"), F.log1p(suppliers.cast("double")).alias("log_num_suppliers"))


def two_way_effects(relations: DataFrame) -> DataFrame:
    """Do suppliers sell more to municipalities that keep them, given everybody's usual level?"""
    relations, years = with_year_indicators(relations)
    fit = two_way_fit(relations, "org_number", KEY, "log_revenue", ["prior_years", "log_num_suppliers", *years])
    return coefficient_frame(relations.sparkSession, fit)


# ---------------------------------------------------------------- jobs


def fixed_effects_clustered_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clustered_estimates(fit_sample(build_model_table(spark, tables_dir, "fixed_effects_clustered")))


def bootstrap_estimates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bootstrap_estimates(fit_sample(build_model_table(spark, tables_dir, "bootstrap_estimates")))


def dynamic_panel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dynamic_panel(fit_sample(build_model_table(spark, tables_dir, "dynamic_panel")))


def two_way_effects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fit over the relations, which are saved first since it reads them twice."""
    relations = supplier_relations(staffing_lines(load_invoices(spark, tables_dir)))
    return two_way_effects(save_and_reload(relations, stage_path(spark, tables_dir, "two_way_effects", "relations")))
