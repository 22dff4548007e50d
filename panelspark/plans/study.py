"""The loyalty study end to end: the regression table, panel checks, within,
year-effects and random-effects fits, the Hausman test and residual diagnostics.

The model table is written to a stage folder and every fit reads it back, so
the upstream jobs run once however many passes the fits make.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

from panelspark.functions.text import key_lower_squish
from panelspark.models.estimators import Fit, fit_statistics, hausman, random_fit, within_fit
from panelspark.models.moments import PanelMoments, complete_rows, panel_moments
from panelspark.operators.ranking import exact_quantiles
from panelspark.plans.indicators import cost_features_frame, cost_features_of, surplus_features_frame, surplus_features_of
from panelspark.plans.loyalty import analysis_sample, loyalty_panel_table, panel_from_lines, published_share_lines
from panelspark.plans.population import load_population_long, name_keys, population_long
from panelspark.plans.shares import keyed_share_lines, load_shares
from panelspark.session import stage_path
from panelspark.sources.csv import read_population_csv, read_share_csv, read_wide_csv
from panelspark.sources.tables import read_table, save_and_reload

ENTITY = "mun_key"
RESPONSE = "loyalty_adj"
REGRESSORS = ("log_num_suppliers", "surplus_lag1", "hcpi_change")
MODEL_COLUMNS = ("mun_key", "mun_name", "year", "loyalty_adj", "log_num_suppliers", "surplus_lag1", "hcpi_change")
QUANTILE_PROBS = (0.0, 0.25, 0.5, 0.75, 1.0)

COEF_SCHEMA = StructType([
    StructField("term", StringType()), StructField("estimate", DoubleType()),
    StructField("std_error", DoubleType()), StructField("t_value", DoubleType()),
    StructField("p_value", DoubleType()),
])
SUMMARY_SCHEMA = StructType([
    StructField("n_obs", LongType()), StructField("n_entities", LongType()), StructField("df_resid", LongType()),
    *[StructField(c, DoubleType()) for c in (
        "rss", "tss", "r_squared", "adj_r_squared", "f_stat", "f_p_value",
        "resid_min", "resid_q1", "resid_median", "resid_q3", "resid_max")],
])


def model_table(sample: DataFrame, surplus: DataFrame, cost: DataFrame, key: str | None = None) -> DataFrame:
    """Sample rows left-joined on (mun_key, year) to lagged surplus and absolute
    cost change; rows without a cost change are dropped.

    The key is the normalised municipality name, or else the column ``key``, such
    as a municipality code, which all three tables must then have."""
    own = F.col(key) if key else key_lower_squish(F.col("municipality"))
    other = F.col(key or "mun_key").alias("mun_key")
    s = sample.select(
        own.alias("mun_key"), F.col("municipality").alias("mun_name"), "year", "loyalty_adj", "log_num_suppliers")
    joined = s.join(surplus.select(other, "year", "surplus_lag1"), ["mun_key", "year"], "left") \
        .join(cost.select(other, "year", "hcpi_change"), ["mun_key", "year"], "left")
    return joined.where(F.col("hcpi_change").isNotNull()).select(*MODEL_COLUMNS)


def build_model_table(spark: SparkSession, tables_dir: str, job: str, write_stages: bool = False) -> DataFrame:
    """Run the upstream jobs and return the saved model table.

    With ``write_stages`` the loyalty panel, analysis sample and both feature
    tables are saved too and the model table is built from the saved copies."""
    def stage(df: DataFrame, name: str) -> DataFrame:
        return save_and_reload(df, stage_path(spark, tables_dir, job, name)) if write_stages else df

    if write_stages:
        panel = loyalty_panel_table(spark, tables_dir, job)
    else:
        panel = panel_from_lines(published_share_lines(load_shares(spark, tables_dir)),
                                 load_population_long(spark, tables_dir))
    sample = stage(analysis_sample(panel), "analysis_sample")
    cost = stage(cost_features_frame(spark, tables_dir), "cost_features")
    surplus = stage(surplus_features_frame(spark, tables_dir), "surplus_features")
    return save_and_reload(model_table(sample, surplus, cost), stage_path(spark, tables_dir, job, "model_table"))


def index_violations(model: DataFrame) -> DataFrame:
    counts = model.groupBy("mun_key", "year").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.where((F.col("n_rows") > 1) | F.col("mun_key").isNull() | F.col("year").isNull())


def dimensions(model: DataFrame) -> DataFrame:
    """Entities, periods, rows and the range of rows per entity."""
    spark = model.sparkSession
    per_entity = model.groupBy("mun_key").agg(
        F.count(F.lit(1)).alias("r"), F.count_distinct("year").alias("y"))
    agg = per_entity.agg(
        F.count(F.col("mun_key")).alias("n_entities"), F.sum("r").alias("n_rows"),
        F.min("r").alias("min_periods"), F.max("r").alias("max_periods"),
        F.min("y").alias("min_years"), F.max("y").alias("max_years")).first()
    n_periods = model.agg(F.count_distinct("year")).first()[0]
    n_rows = int(agg["n_rows"] or 0)
    balanced = (n_rows > 0 and agg["min_periods"] == n_periods and agg["max_periods"] == n_periods
                and agg["min_years"] == n_periods and agg["max_years"] == n_periods)
    schema = StructType([StructField(c, LongType()) for c in
                         ("n_entities", "n_periods", "n_rows", "min_periods", "max_periods")]
                        + [StructField("balanced", BooleanType())])
    return spark.createDataFrame(
        [(int(agg["n_entities"] or 0), int(n_periods), n_rows,
          None if agg["min_periods"] is None else int(agg["min_periods"]),
          None if agg["max_periods"] is None else int(agg["max_periods"]), bool(balanced))], schema)


def fit_sample(model: DataFrame) -> DataFrame:
    return complete_rows(model, [RESPONSE, *REGRESSORS])


def with_year_indicators(sample: DataFrame) -> tuple[DataFrame, list[str]]:
    """0/1 columns ``year_YYYY`` for every sample year but the earliest.  The
    year list is bounded by the number of periods."""
    years = sorted(r[0] for r in sample.select("year").distinct().collect())
    names = [f"year_{y}" for y in years[1:]]
    cols = {n: (F.col("year") == F.lit(y)).cast("double") for n, y in zip(names, years[1:])}
    return (sample.withColumns(cols) if cols else sample), names


def coefficient_frame(spark: SparkSession, fit: Fit) -> DataFrame:
    return spark.createDataFrame(fit.coefficient_rows(), COEF_SCHEMA)


def residuals(sample: DataFrame, fit: Fit) -> DataFrame:
    """Per-row within residuals, computed on the executors with the estimates as literals."""
    w = Window.partitionBy(ENTITY)
    r = F.col(RESPONSE) - F.avg(RESPONSE).over(w)
    for term, est in zip(fit.terms, fit.estimate):
        x = F.col(term).cast("double")
        r = r - F.lit(float(est)) * (x - F.avg(x).over(w))
    return sample.select(ENTITY, "year", RESPONSE, F.avg(RESPONSE).over(w).alias("entity_mean"), r.alias("residual"))


def summary_frame(spark: SparkSession, sample: DataFrame, fit: Fit) -> DataFrame:
    resid = residuals(sample, fit)
    rss = float(resid.agg(F.sum(F.col("residual") * F.col("residual"))).first()[0] or 0.0)
    qs = exact_quantiles(resid, "residual", QUANTILE_PROBS)
    fit = dataclasses.replace(fit, rss=rss)
    stats = fit_statistics(fit)
    return spark.createDataFrame([(
        fit.n_obs, fit.n_entities, fit.df_resid, rss, float(fit.tss), stats["r_squared"], stats["adj_r_squared"],
        stats["f_stat"], stats["f_p_value"], *[None if q is None else float(q) for q in qs],
    )], SUMMARY_SCHEMA)


def moments(sample: DataFrame, terms: Sequence[str], between: bool = True) -> PanelMoments:
    return panel_moments(sample, ENTITY, RESPONSE, list(terms), between)


def estimates_frame(model: DataFrame) -> DataFrame:
    """Estimates and standard errors of the within, random-effects and year-effects fits in one table."""
    sample = fit_sample(model)
    m = moments(sample, REGRESSORS)
    fe = within_fit(m)
    re = random_fit(m, fe)
    year_sample, years = with_year_indicators(sample)
    fey = within_fit(moments(year_sample, [*REGRESSORS, *years], between=False))
    rows = [(label, name, est, se) for label, fit in (("within", fe), ("random", re), ("within_year", fey))
            for name, est, se, _, _ in fit.coefficient_rows()]
    schema = StructType([StructField("model", StringType()), StructField("term", StringType()),
                         StructField("estimate", DoubleType()), StructField("std_error", DoubleType())])
    return model.sparkSession.createDataFrame(rows, schema)


def study_from_csv(spark: SparkSession, folder: str, null_text: str = "NA") -> DataFrame:
    """The whole study from CSV exports: ``supplier_shares``, ``population_wide``, ``health_cost_wide`` and
    ``operating_results_wide``, each a ``.csv`` file or folder of files in ``folder``.

    Every stage is saved.  A missing column, or an indicator without one of the
    population's years, stops the job with an error."""
    files = {name: f"{folder.rstrip('/')}/{name}.csv" for name in (
        "supplier_shares", "population_wide", "health_cost_wide", "operating_results_wide")}
    population = read_population_csv(spark, files["population_wide"], null_text)
    cost, result = (read_wide_csv(spark, files[name], null_text=null_text) for name in ("health_cost_wide", "operating_results_wide"))
    for table in (cost, result):
        if missing := set(population.columns) - set(table.columns):
            raise ValueError(f"no column {', '.join(sorted(missing))} among {', '.join(table.columns)}")

    def stage(df: DataFrame, name: str) -> DataFrame:
        return save_and_reload(df, stage_path(spark, folder, "study_from_csv", name))

    lines = published_share_lines(read_share_csv(spark, files["supplier_shares"], null_text))
    panel = stage(panel_from_lines(lines, population_long(population)), "loyalty_panel")
    table = model_table(stage(analysis_sample(panel), "analysis_sample"), stage(surplus_features_of(result), "surplus_features"),
                        stage(cost_features_of(cost), "cost_features"))
    return estimates_frame(stage(table, "model_table"))


# ---------------------------------------------------------------- jobs


def model_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_model_table(spark, tables_dir, "model_table")


def panel_index_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return index_violations(build_model_table(spark, tables_dir, "panel_index_check"))


def panel_dimensions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions(build_model_table(spark, tables_dir, "panel_dimensions"))


def fixed_effects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    sample = fit_sample(build_model_table(spark, tables_dir, "fixed_effects"))
    return coefficient_frame(spark, within_fit(moments(sample, REGRESSORS, between=False)))


def fixed_effects_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    sample, years = with_year_indicators(fit_sample(build_model_table(spark, tables_dir, "fixed_effects_year")))
    return coefficient_frame(spark, within_fit(moments(sample, [*REGRESSORS, *years], between=False)))


def random_effects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    sample = fit_sample(build_model_table(spark, tables_dir, "random_effects"))
    return coefficient_frame(spark, random_fit(moments(sample, REGRESSORS)))


def random_effects_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    sample = fit_sample(build_model_table(spark, tables_dir, "random_effects_components"))
    m = moments(sample, REGRESSORS)
    comps = random_fit(m).extra
    rows = [(t, m.rows[t] // t, float(comps["sigma2_e"]), float(comps["sigma2_u_raw"]), float(comps["sigma2_u"]),
             float(comps["theta"][t]))
            for t in sorted(m.rows)]
    schema = StructType([StructField("t_rows", LongType()), StructField("n_entities", LongType()),
                         *[StructField(c, DoubleType()) for c in
                           ("sigma2_e", "sigma2_u_raw", "sigma2_u", "theta")]])
    return spark.createDataFrame(rows, schema)


def hausman_test_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    sample = fit_sample(build_model_table(spark, tables_dir, "hausman_test"))
    m = moments(sample, REGRESSORS)
    fe = within_fit(m)
    h = hausman(fe, random_fit(m, fe))
    schema = StructType([StructField("statistic", DoubleType()), StructField("df", IntegerType()),
                         StructField("p_value", DoubleType()), StructField("positive_definite", BooleanType())])
    return spark.createDataFrame([(float(h["statistic"]), int(h["df"]),
                                   None if h["p_value"] is None else float(h["p_value"]),
                                   bool(h["positive_definite"]))], schema)


def regression_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    sample = fit_sample(build_model_table(spark, tables_dir, "regression_summary"))
    return summary_frame(spark, sample, within_fit(moments(sample, REGRESSORS, between=False)))


def regression_summary_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    sample, years = with_year_indicators(
        fit_sample(build_model_table(spark, tables_dir, "regression_summary_year")))
    return summary_frame(spark, sample, within_fit(moments(sample, [*REGRESSORS, *years], between=False)))


def fixed_effects_residuals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    sample = fit_sample(build_model_table(spark, tables_dir, "fixed_effects_residuals"))
    return residuals(sample, within_fit(moments(sample, REGRESSORS, between=False)))


def study_estimates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stage written to its folder, then the three fits on the saved model table."""
    return estimates_frame(build_model_table(spark, tables_dir, "study_estimates", write_stages=True))


def unmatched_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share and indicator names with no population row, which silently drop out of the panel."""
    keys = name_keys(read_table(spark, tables_dir, "population_wide"))
    upper = keys.select(F.col("key_upper_trim").alias("key"))
    lower = keys.select(F.col("key_lower_squish").alias("key"))

    def report(df: DataFrame, source: str, population_keys: DataFrame) -> DataFrame:
        per_key = df.groupBy("key").agg(F.count(F.lit(1)).alias("n_rows"), F.min("year").alias("first_year"),
                                        F.max("year").alias("last_year"))
        return per_key.join(population_keys, "key", "left_anti").select(
            F.lit(source).alias("source"), "key", "n_rows", "first_year", "last_year")

    shares = keyed_share_lines(load_shares(spark, tables_dir)).select(F.col("municipality_key").alias("key"), "year")
    cost = cost_features_frame(spark, tables_dir).select(F.col("mun_key").alias("key"), "year")
    surplus = surplus_features_frame(spark, tables_dir).select(F.col("mun_key").alias("key"), "year")
    return report(shares, "shares", upper).unionByName(report(cost, "health_cost", lower)) \
        .unionByName(report(surplus, "operating_result", lower))
