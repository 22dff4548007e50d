"""Staffing revenue at several levels and points in time: all grains in one
table, shares as they stood when each year's exports ended, and supplier counts
over any run of years from stored sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions.numbers import money_sum
from panelspark.functions.text import key_upper_trim
from panelspark.plans.invoices import (MARKET_SHARE_COLUMNS, invoice_amounts, load_invoices, revenue_by, shares_within,
                                       staffing_lines, year_from_text)
from panelspark.session import stage_path
from panelspark.sources.tables import save_and_reload

#: Levels of the revenue table and their columns; the first one is the finest.
GRAINS = {
    "detail": ("name", "year", "municipality", "function_area", "county"),
    "supplier_year": ("name", "year", "municipality"),
    "municipality_year": ("year", "municipality"),
    "supplier": ("name",),
}
#: Sketch size: 2**14 registers keep the error of a count near one percent.
SKETCH_BITS = 14
WHOLE_COUNTRY = "all"


def revenue_rollup(lines: DataFrame) -> DataFrame:
    """Revenue and lines at every level of ``GRAINS`` in one table, columns outside a level null.

    The lines are read and summed once; the coarser levels are grouping sets over
    the finest one's rows."""
    detail = GRAINS["detail"]
    finest = revenue_by(lines, detail, with_lines=True)
    summed = finest.groupingSets([[F.col(c) for c in columns] for columns in GRAINS.values()], *detail).agg(
        F.grouping_id().alias("_level"), money_sum("revenue").alias("revenue"), F.sum("n_lines").alias("n_lines"))
    level = F.lit(None).cast("string")
    for grain, columns in GRAINS.items():
        absent = sum(1 << at for at, c in enumerate(reversed(detail)) if c not in columns)
        level = F.when(F.col("_level") == absent, F.lit(grain)).otherwise(level)
    return summed.select(level.alias("grain"), *detail, "revenue", "n_lines")


def revenue_as_known(lines: DataFrame) -> DataFrame:
    """Market shares as they stood at the end of every year in which lines were exported.

    A line counts from the ``known_year`` of its ``extracted_at`` on.  Lines are
    summed per export year first.  Each supplier, year and municipality then gets
    a row for every known year since its first, and a running sum over these rows
    gives the revenue known by then.  Lines without an export time are left out."""
    amount, _ = invoice_amounts()
    key = ["name", "year", "municipality"]
    added = lines.where("extracted_at IS NOT NULL").select(
        "name", year_from_text(F.col("year")).alias("year"), "municipality", F.year("extracted_at").alias("known_year"),
        amount.alias("_amount")).groupBy(*key, "known_year").agg(F.coalesce(money_sum("_amount"), F.lit(0.0)).alias("revenue"))
    # one entry per calendar year of exports
    years = sorted(r[0] for r in lines.select(F.year("extracted_at")).distinct().collect() if r[0] is not None)
    per_key = added.groupBy(*key).agg(F.map_from_entries(F.collect_list(F.struct("known_year", "revenue"))).alias("added"),
                                      F.min("known_year").alias("first"))
    since = F.filter(F.array(*map(F.lit, years)).cast("array<int>"), lambda y: y >= F.col("first"))
    rows = per_key.select(*key, "added", F.explode(since).alias("known_year"))
    known = money_sum(F.coalesce(F.try_element_at("added", F.col("known_year")), F.lit(0.0)),
                      Window.partitionBy(*key).orderBy("known_year"))
    revenue = rows.select("known_year", *key, known.alias("revenue"))
    return shares_within(revenue, ["known_year", "year", "municipality"], "total_revenue", "market_share", 4).select(
        "known_year", *MARKET_SHARE_COLUMNS)


def supplier_sketches(lines: DataFrame) -> DataFrame:
    """``area, year, suppliers``: a mergeable sketch of the suppliers with lines in each area and year.

    Areas are counties (upper case, trimmed) and ``'all'``.  Sketches of two sets
    of lines combine with ``hll_union_agg`` to that of both together."""
    areas = F.explode(F.array(F.lit(WHOLE_COUNTRY), key_upper_trim(F.col("county"))))
    return (lines.select(areas.alias("area"), year_from_text(F.col("year")).alias("year"), "org_number")
            .where("area IS NOT NULL AND year IS NOT NULL").groupBy("area", "year")
            .agg(F.hll_sketch_agg("org_number", F.lit(SKETCH_BITS)).alias("suppliers")))


def suppliers_in_runs(sketches: DataFrame) -> DataFrame:
    """Suppliers per area and run of years ``first_year`` to ``last_year``, from stored sketches alone."""
    years = sorted(r[0] for r in sketches.select("year").distinct().collect())  # one entry per calendar year
    every = F.array(*map(F.lit, years)).cast("array<int>")
    runs = (sketches.withColumn("first_year", F.explode(F.filter(every, lambda y: y <= F.col("year"))))
            .withColumn("last_year", F.explode(F.filter(every, lambda y: y >= F.col("year")))))
    return runs.groupBy("area", "first_year", "last_year").agg(
        F.hll_sketch_estimate(F.hll_union_agg("suppliers")).alias("num_suppliers"))


# ---------------------------------------------------------------- jobs


def revenue_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_rollup(staffing_lines(load_invoices(spark, tables_dir)))


def revenue_as_known_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_as_known(staffing_lines(load_invoices(spark, tables_dir)))


def supplier_sketches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketches written to the stage folder, then every run of years answered from them."""
    sketches = supplier_sketches(staffing_lines(load_invoices(spark, tables_dir)))
    return suppliers_in_runs(save_and_reload(sketches, stage_path(spark, tables_dir, "supplier_sketches", "sketches")))
