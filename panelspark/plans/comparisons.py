"""Reports that set two sources side by side: market concentration, published
against invoiced shares, loyalty around an election, and invoices re-keyed to
the municipalities that exist after mergers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.numbers import money_sum
from panelspark.functions.text import key_upper_trim
from panelspark.plans.elections import load_seats, majority_transition
from panelspark.plans.invoices import load_invoices, revenue_by, shares_within, staffing_lines
from panelspark.plans.loyalty import loyalty_panel_table
from panelspark.plans.shares import dedupe_keep_first, load_shares, resolved_shares
from panelspark.session import stage_path
from panelspark.sources.tables import read_table, save_and_reload

KEY = "municipality_key"


def keyed_lines(lines: DataFrame) -> DataFrame:
    """Invoice lines with the municipality's upper-cased, trimmed name as ``municipality_key``."""
    return lines.withColumn(KEY, key_upper_trim(F.col("municipality")))


def market_concentration(lines: DataFrame) -> DataFrame:
    """Suppliers, Herfindahl index and leading supplier per municipality and year.

    A supplier is an organisation number; lines without one count as one
    supplier.  Only suppliers with revenue above 0 take part.  Ties for the lead
    go to the smallest number."""
    revenue = revenue_by(keyed_lines(lines), [KEY, "year", "org_number"]).where("revenue > 0")
    total = money_sum("revenue")
    lead = F.min(F.struct((-F.col("revenue")).alias("below"), F.col("org_number")))
    return revenue.groupBy(KEY, "year").agg(
        F.count(F.lit(1)).alias("num_suppliers"),
        (F.sum(F.col("revenue") * F.col("revenue")) / (total * total)).alias("hhi"),
        lead["org_number"].alias("top_supplier"),
        (F.max("revenue") / total).alias("top_share"),
    )


def share_reconciliation(published: DataFrame, lines: DataFrame) -> DataFrame:
    """Published shares beside the shares that the invoice ``lines`` give.

    ``published`` holds one ``share`` per municipality key, year and name.  Both
    sides are stacked and grouped, so missing names or years meet as well."""
    revenue = revenue_by(keyed_lines(lines), [KEY, "year", "name"])
    invoiced = shares_within(revenue, [KEY, "year"], "total_revenue", "invoiced_share", None)
    none = F.lit(None).cast("double")
    both = published.select(KEY, "year", "name", F.lit("published").alias("side"), F.col("share").alias("published_share"),
                            none.alias("invoiced_share")).union(
        invoiced.select(KEY, "year", "name", F.lit("invoices"), none, "invoiced_share"))
    return both.groupBy(KEY, "year", "name").agg(
        F.when(F.min("side") != F.max("side"), "both").otherwise(F.min("side")).alias("found_in"),
        F.max("published_share").alias("published_share"), F.max("invoiced_share").alias("invoiced_share"),
    ).withColumn("share_gap", F.col("published_share") - F.col("invoiced_share"))


def loyalty_by_majority_change(panel: DataFrame, transitions: DataFrame, last_before: int = 2019) -> DataFrame:
    """Mean masked loyalty up to ``last_before`` and after it, per change of council majority.

    Every municipality with loyalty in both periods weighs the same.  One
    without a transition, or with several that disagree, is 'Unclear'."""
    change = F.col("change_majority")
    classes = transitions.groupBy(key_upper_trim(F.col("municipality_name")).alias("municipality")).agg(
        F.when(F.min(change) == F.max(change), F.min(change)).alias("change_majority"))
    early = F.col("year") <= last_before
    means = panel.groupBy("municipality").agg(
        F.avg(F.when(early, F.col("loyalty_adj"))).alias("before"),
        F.avg(F.when(~early, F.col("loyalty_adj"))).alias("after")).where("before IS NOT NULL AND after IS NOT NULL")
    return means.join(classes, "municipality", "left").groupBy(
        F.coalesce(change, F.lit("Unclear")).alias("change_majority")).agg(
        F.count(F.lit(1)).alias("num_municipalities"), F.avg("before").alias("loyalty_before"),
        F.avg("after").alias("loyalty_after"),
    ).withColumn("loyalty_change", F.col("loyalty_after") - F.col("loyalty_before"))


def merger_remap(lines: DataFrame, register: DataFrame) -> DataFrame:
    """Invoice lines keyed to the municipality that their new id names in ``register``.

    An id that the register lacks keeps the line's own municipality.  Of several
    names for one id the one in use longest counts, so no line is repeated."""
    last_year = F.coalesce("last_year", F.lit(9999))
    names = register.where("municipality IS NOT NULL").groupBy(F.col("municipality_id").alias("new_municipality_id")).agg(
        F.min(F.struct((-last_year).alias("order"), F.col("municipality").alias("name")))["name"].alias("_registered"))
    new, original = F.col("new_municipality_id"), F.col("original_municipality_id")
    return lines.join(names, "new_municipality_id", "left").select(
        "line_id", "name", "year", F.col("municipality").alias("billed_municipality"), new.alias("municipality_id"),
        key_upper_trim(F.coalesce("_registered", "municipality")).alias(KEY),
        (original.isNotNull() & ~original.eqNullSafe(new)).alias("absorbed"), "revenue")


# ---------------------------------------------------------------- jobs


def market_concentration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market_concentration(staffing_lines(load_invoices(spark, tables_dir)))


def share_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return share_reconciliation(resolved_shares(dedupe_keep_first(load_shares(spark, tables_dir))),
                                staffing_lines(load_invoices(spark, tables_dir)))


def loyalty_by_majority_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    panel = loyalty_panel_table(spark, tables_dir, "loyalty_by_majority_change")
    return loyalty_by_majority_change(panel, majority_transition(load_seats(spark, tables_dir)))


def merger_remap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The re-keyed invoice table, written to its stage folder and read back."""
    keyed = merger_remap(read_table(spark, tables_dir, "historic_invoices"),
                         read_table(spark, tables_dir, "municipality_register"))
    return save_and_reload(keyed, stage_path(spark, tables_dir, "merger_remap", "invoices_by_municipality"))
