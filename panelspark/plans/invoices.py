"""Staffing invoices: typed ingest, sector filter, supplier revenue, market
shares, rankings and load audits.

The invoice export is the fact table that grows with the data.  Every job here
reads it once, projects the few columns it needs (pruned at the Parquet scan),
filters the sector at the scan, parses amounts with native expressions and
aggregates with map-side partial sums, so a supplier holding a large share of
all lines is pre-aggregated before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions.numbers import money_sum, parse_mixed_locale_amount
from panelspark.functions.text import key_upper_trim
from panelspark.operators.ranking import rank_by_total
from panelspark.operators.reshape import rename_by_position
from panelspark.operators.turnover import entries_exits
from panelspark.session import stage_path
from panelspark.sources.tables import read_table, save_and_reload

# Positional names of the 23 columns of the municipal purchasing export, in file order.
EXPORT_COLUMNS = (
    "org_form", "name", "larger_companies", "year", "original_municipality_id",
    "new_municipality_id", "municipality", "county_number", "county", "revenue",
    "num_invoices", "function_code", "account_code", "ncode1", "regi_friv", "regi_vat",
    "main_area", "industry_text", "function_area", "account_name", "original_municipality",
    "corporate_group", "org_number",
)

# Sector label of healthcare staffing purchases in the export.
STAFFING_SECTOR = "Bemanning"

# Suppliers followed in the market-share report (a fixed list, not a top-k).
DEFAULT_WATCHLIST = (
    "NORDLYS HELSEBEMANNING AS",
    "AURORA OMSORG NORGE AS",
    "KYSTPLEIE BEMANNING AS",
    "TINDEHELSE AS",
)

MARKET_SHARE_COLUMNS = ("name", "year", "municipality", "revenue", "total_revenue", "market_share")


def year_from_text(c: Column) -> Column:
    """Integer year when the text is exactly four digits, else null."""
    return F.when(c.rlike("^[0-9]{4}$"), c.cast("int"))


def load_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw export with its columns named by position, whatever its own headers say.

    A file with fewer columns than the export has stops with an error."""
    return rename_by_position(read_table(spark, tables_dir, "staffing_invoices"), (*EXPORT_COLUMNS, "extracted_at"))


def staffing_lines(invoices: DataFrame, sector: str = STAFFING_SECTOR) -> DataFrame:
    """Lines whose ``main_area`` equals ``sector`` exactly; null sectors are dropped."""
    return invoices.where(F.col("main_area") == F.lit(sector))


def invoice_amounts(repair: bool = False) -> tuple[Column, Column]:
    """Parsed ``revenue`` text and its status (see ``parse_mixed_locale_amount``)."""
    return parse_mixed_locale_amount(F.col("revenue"), repair=repair)


def typed_invoices(invoices: DataFrame, repair: bool = False) -> DataFrame:
    """Typed, audited invoice lines: casts that fail give null, no line is dropped."""
    amount, status = invoice_amounts(repair)
    num = F.col("num_invoices")
    return invoices.select(
        "name",
        year_from_text(F.col("year")).alias("year"),
        "municipality", "county", "function_area", "main_area",
        amount.alias("amount"),
        status.alias("amount_status"),
        F.when(num.rlike("^[0-9]+$"), num.try_cast("int")).alias("num_invoices"),
        F.coalesce(F.col("corporate_group"), F.lit("")).alias("corporate_group"),
        "org_number", "extracted_at",
    )


def revenue_audit(typed: DataFrame) -> DataFrame:
    """Lines and parsed sum per (year, amount_status)."""
    return typed.groupBy("year", "amount_status").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(money_sum("amount"), F.lit(0.0)).alias("amount_sum"),
    )


def repeat_audit(invoices: DataFrame) -> DataFrame:
    """Repeated export lines per year.

    A *line* is the 23 export columns; an *export* is a line with its
    ``extracted_at``.  Exact repeats are exports that occur more than once;
    re-exports are later exports of a line with another ``extracted_at``.
    ``repeat_amount`` is the parsed amount carried by every line beyond the
    first copy - what a per-line sum counts more than once.

    A line travels as the SHA-256 digest of its columns with its year and
    amount, never with its long texts.  Counting exports first lets map-side
    partial aggregation collapse identical copies before the shuffle, so a pile
    of copies never meets in one task.
    """
    amount, _ = invoice_amounts()
    # JSON leaves nulls out, so a null and an empty text differ
    digest = F.unhex(F.sha2(F.to_json(F.struct(*EXPORT_COLUMNS)), 256))
    lines = invoices.select(digest.alias("_line"), "extracted_at", year_from_text(F.col("year")).alias("year"),
                            amount.alias("_amount"))
    carried = [F.first(c).alias(c) for c in ("year", "_amount")]
    per_export = lines.groupBy("_line", "extracted_at").agg(F.count(F.lit(1)).alias("_c"), *carried)
    per_line = per_export.groupBy("_line").agg(F.sum("_c").alias("_n"), F.count(F.lit(1)).alias("_k"), *carried)
    return per_line.groupBy("year").agg(
        F.sum("_n").alias("n_lines"),
        F.count(F.lit(1)).alias("n_distinct_lines"),
        (F.sum("_n") - F.sum("_k")).alias("exact_repeats"),
        F.count(F.when(F.col("_k") > 1, 1)).alias("reexported_lines"),
        F.sum(F.col("_k") - 1).alias("extra_exports"),
        F.coalesce(money_sum(F.col("_amount") * (F.col("_n") - 1)), F.lit(0.0)).alias("repeat_amount"),
    )


def revenue_by(lines: DataFrame, grain: Sequence[str], with_lines: bool = False, repair: bool = False) -> DataFrame:
    """Sum of parsed amounts per ``grain`` (texts exact, year as integer); 0 when none parsed."""
    amount, _ = invoice_amounts(repair)
    cols = [year_from_text(F.col(g)).alias(g) if g == "year" else F.col(g) for g in grain]
    aggs = [F.coalesce(money_sum("_amount"), F.lit(0.0)).alias("revenue")]
    if with_lines:
        aggs.append(F.count(F.lit(1)).alias("n_lines"))
    return lines.select(*cols, amount.alias("_amount")).groupBy(*grain).agg(*aggs)


def shares_within(revenue: DataFrame, group: Sequence[str], total_name: str, share_name: str,
                  decimals: int | None) -> DataFrame:
    """Add the group total of ``revenue`` and each row's share of it.

    The total is a window sum over the already aggregated rows, so each group
    (one municipality-year, or one county-year) is one window partition of at
    most one row per supplier.  The share is null when the total is 0.
    """
    total = money_sum("revenue", Window.partitionBy(*group))
    share = F.col("revenue") / F.col(total_name)
    if decimals is not None:
        share = F.bround(share, decimals)
    return revenue.withColumn(total_name, total).withColumn(
        share_name, F.when(F.col(total_name) != 0, share)
    )


def market_share(lines: DataFrame, repair: bool = False) -> DataFrame:
    """Supplier revenue, municipality-year total and share rounded to 4 decimals
    (ties to even).  Shares are not clamped, so negative amounts can push them
    outside [0, 1].  ``repair`` reads more amounts (``parse_mixed_locale_amount``)."""
    revenue = revenue_by(lines, ["name", "year", "municipality"], repair=repair)
    return shares_within(revenue, ["year", "municipality"], "total_revenue", "market_share", 4).select(
        *MARKET_SHARE_COLUMNS
    )


def supplier_ranking(shares: DataFrame) -> DataFrame:
    """All-time revenue per supplier name and its rank, ties broken by name."""
    totals = shares.groupBy("name").agg(money_sum("revenue").alias("total_revenue"))
    return rank_by_total(totals, "total_revenue", "name").select("name", "total_revenue", "rank")


def watchlist_shares(shares: DataFrame, names: Sequence[str] = DEFAULT_WATCHLIST) -> DataFrame:
    """Rows of the listed suppliers; the filter stays above the share window, so
    totals keep every supplier in the denominator."""
    return shares.where(F.col("name").isin(*names))


def supplier_retention(shares: DataFrame) -> DataFrame:
    """Per supplier and year with buyers in that year or the year before:
    buyers won, lost and kept, and the share of last year's buyers kept.

    The supplier-side view of loyalty, on the market-share rows: a buyer counts
    when the supplier has a row for it in the year, whatever the amount."""
    moves = entries_exits(shares.select("name", "year", "municipality"), ["name"], "year", "municipality")
    kept, lost = F.col("stayers"), F.col("leavers")
    return moves.select(
        "name", "year", F.col("entrants").alias("buyers_won"), F.col("leavers").alias("buyers_lost"),
        F.col("stayers").alias("buyers_kept"),
        F.when(kept + lost > 0, kept / (kept + lost)).alias("retention"),
    )


def merged_buyer_spend(lines: DataFrame, merged_from: int = 2020) -> DataFrame:
    """Staffing spend per merged municipality code and year, absorbed buyers included.

    Lines billed before a merger to an absorbed municipality carry its old code
    in ``original_municipality_id`` and the merged code in
    ``new_municipality_id``.  Grouping by the new code keeps their spend with
    the municipality that exists today.  ``buyer`` names the code: the buyer
    text written most often on its lines from ``merged_from`` on (ties to the
    smallest text), null when it has none.  The lines are read once and summed
    per code, year and buyer text; what is left, a few rows per code, is dealt
    by code and gives both the spend and the name.
    """
    amount, _ = invoice_amounts()
    code, text = F.col("municipality_id"), F.col("municipality")
    summed = lines.select(
        F.col("new_municipality_id").alias("municipality_id"), year_from_text(F.col("year")).alias("year"),
        "municipality", "original_municipality_id", amount.alias("_amount"),
    ).groupBy("municipality_id", "year", "municipality", "original_municipality_id").agg(
        F.count(F.lit(1)).alias("_n"), money_sum("_amount").alias("_amount")).repartition("municipality_id")
    recent = F.sum(F.when(F.col("year") >= merged_from, F.col("_n"))).over(Window.partitionBy(code, text))
    named = F.when(code.isNotNull() & F.col("_recent").isNotNull(), F.struct(-F.col("_recent"), text.alias("buyer")))
    best = F.min(named).over(Window.partitionBy(code))
    absorbed = F.when(F.col("original_municipality_id") != code, F.col("_amount"))
    return summed.withColumn("_recent", recent).withColumn("_best", best).groupBy("municipality_id", "year").agg(
        F.first("_best.buyer").alias("buyer"),
        F.coalesce(money_sum("_amount"), F.lit(0.0)).alias("spend"),
        F.coalesce(money_sum(absorbed), F.lit(0.0)).alias("absorbed_spend"),
        F.count_distinct("original_municipality_id").alias("n_billed_codes"),
    ).select("municipality_id", "buyer", "year", "spend", "absorbed_spend", "n_billed_codes")


def county_market_share(lines: DataFrame) -> DataFrame:
    """Supplier revenue and unrounded share within each county and year."""
    revenue = revenue_by(lines, ["county", "year", "name"])
    return shares_within(revenue, ["county", "year"], "county_total", "share", None).select(
        "county", "year", "name", "revenue", "county_total", "share"
    )


def report_order(shares: DataFrame) -> DataFrame:
    """Year, municipality, largest share first (nulls last), then name."""
    return shares.orderBy(
        F.col("year").asc_nulls_last(), F.col("municipality").asc_nulls_last(),
        F.col("market_share").desc_nulls_last(), F.col("name").asc_nulls_last(),
    )


def spend_per_capita(lines: DataFrame, population: DataFrame) -> DataFrame:
    """Staffing spend per inhabitant for each population key and year.

    ``population`` holds ``municipality_key, year, inhabitants``.  Buyers off
    the population list are left out."""
    amount, _ = invoice_amounts()
    spend = lines.select(
        key_upper_trim(F.col("municipality")).alias("municipality_key"),
        year_from_text(F.col("year")).alias("year"),
        amount.alias("_amount"),
    ).groupBy("municipality_key", "year").agg(F.coalesce(money_sum("_amount"), F.lit(0.0)).alias("spend"))
    joined = population.join(spend, ["municipality_key", "year"], "left")
    return joined.select(
        "municipality_key", "year",
        F.coalesce(F.col("spend"), F.lit(0.0)).alias("spend"),
        "inhabitants",
        F.when(F.col("inhabitants") > 0, F.coalesce(F.col("spend"), F.lit(0.0)) / F.col("inhabitants"))
        .alias("spend_per_capita"),
    )


# ---------------------------------------------------------------- jobs


def staffing_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines of the staffing sector, all columns unchanged."""
    return staffing_lines(load_invoices(spark, tables_dir))


def invoice_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed invoice table, written to its stage folder and read back."""
    typed = typed_invoices(load_invoices(spark, tables_dir))
    return save_and_reload(typed, stage_path(spark, tables_dir, "invoice_ingest", "invoices_typed"))


def invoice_revenue_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_audit(typed_invoices(load_invoices(spark, tables_dir)))


def invoice_repeat_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeats and re-exports of invoice lines per year, all sectors."""
    return repeat_audit(load_invoices(spark, tables_dir))


def clean_amounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invoice line's amount text, parsed value and status."""
    invoices = load_invoices(spark, tables_dir)
    amount, status = invoice_amounts()
    return invoices.select("revenue", amount.alias("amount"), status.alias("status"))


def market_share_table(spark: SparkSession, tables_dir: str, job: str = "market_share") -> DataFrame:
    """Market shares written to the job's stage folder and read back."""
    shares = market_share(staffing_lines(load_invoices(spark, tables_dir)))
    return save_and_reload(shares, stage_path(spark, tables_dir, job, "market_share"))


def market_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market_share_table(spark, tables_dir)


def market_share_repaired_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market shares of amounts read as meant, spaced thousands and negatives included."""
    shares = market_share(staffing_lines(load_invoices(spark, tables_dir)), repair=True)
    return save_and_reload(shares, stage_path(spark, tables_dir, "market_share_repaired", "market_share"))


def revenue_by_grain_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = staffing_lines(load_invoices(spark, tables_dir))
    return revenue_by(lines, ["name", "year", "municipality", "function_area", "county"], with_lines=True)


def supplier_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return supplier_ranking(market_share(staffing_lines(load_invoices(spark, tables_dir))))


def watchlist_shares_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watchlist_shares(market_share(staffing_lines(load_invoices(spark, tables_dir))))


def supplier_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return supplier_retention(market_share(staffing_lines(load_invoices(spark, tables_dir))))


def merged_buyer_spend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merged_buyer_spend(staffing_lines(load_invoices(spark, tables_dir)))


def county_market_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return county_market_share(staffing_lines(load_invoices(spark, tables_dir)))


def market_share_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_order(market_share(staffing_lines(load_invoices(spark, tables_dir))))


def table_roundtrip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the share table (replacing an earlier copy), then read it in a new stage."""
    path = stage_path(spark, tables_dir, "table_roundtrip", "market_share")
    shares = market_share(staffing_lines(load_invoices(spark, tables_dir)))
    save_and_reload(shares, path)
    return spark.read.parquet(path)
