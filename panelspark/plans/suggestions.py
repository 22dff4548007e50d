"""Likely population names for municipality names that match none.

Names are compared by their pieces of three characters.  Two names that share
enough pieces must share one of their rarest, so only those few are joined on:
common pieces such as ``'nd '`` never bring all names together, and no name is
compared with all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.text import key_lower_squish, key_upper_trim
from panelspark.plans.elections import load_seats
from panelspark.plans.invoices import load_invoices
from panelspark.plans.study import unmatched_names_job
from panelspark.session import stage_path
from panelspark.sources.tables import read_table, save_and_reload

PIECE = 3
LEAST_SIMILARITY = 0.4


def pieces(name: Column) -> Column:
    """Distinct runs of ``PIECE`` characters of a name in lower case with one space at each end."""
    text = F.concat(F.lit(" "), key_lower_squish(name), F.lit(" "))
    starts = F.sequence(F.lit(1), F.length(text) - PIECE + 1)
    return F.when(F.length(text) >= PIECE, F.array_distinct(F.transform(starts, lambda at: F.substring(text, at, F.lit(PIECE)))))


def similar_names(left: DataFrame, right: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """``left, right, similarity`` of the names in two one-column tables that share at least ``least`` of their pieces.

    Similarity is pieces in both over pieces in either.  Nulls and names without
    pieces match nothing."""
    spread = [df.select(F.col(df.columns[0]).alias(side)).where(F.col(side).isNotNull()).distinct()
              .select(side, F.explode(pieces(F.col(side))).alias("piece")) for df, side in ((left, "left"), (right, "right"))]
    frequency = spread[1].groupBy("piece").agg(F.count(F.lit(1)).alias("names"))

    def by_rarity(df: DataFrame, side: str) -> DataFrame:
        ranked = F.array_sort(F.collect_list(F.struct(F.coalesce("names", F.lit(0)), "piece")))
        marks = F.bit_or(F.expr("shiftleft(1L, pmod(hash(piece), 64))")).alias(f"{side}_marks")
        ordered = df.join(frequency, "piece", "left").groupBy(side).agg(ranked.alias("ranked"), marks).select(
            side, F.col("ranked.piece").alias(f"{side}_pieces"), F.size("ranked").alias(f"{side}_n"), f"{side}_marks")
        # a name with n pieces shares at least ceil(least * n) of them, hence one of the others' complement and one more
        enough = (F.col(f"{side}_n") - F.ceil(F.col(f"{side}_n") * least - 1e-9) + 1).cast("int")
        rare = ordered.select("*", F.explode(F.slice(f"{side}_pieces", F.lit(1), enough)).alias("piece"))
        # few bytes make many pairs, so the number of tasks follows the cores and not the bytes
        return rare.repartition(4 * df.sparkSession.sparkContext.defaultParallelism, "piece")

    common, n = F.array_intersect("left_pieces", "right_pieces"), F.col("left_n") + F.col("right_n")
    similarity = F.size(common) / (n - F.size(common))
    # every piece sets one of 64 marks; marks in both names, and pieces that share a mark, bound the pieces in both
    bound = F.bit_count(F.col("left_marks").bitwiseAND(F.col("right_marks"))) + F.col("left_n") - F.bit_count("left_marks")
    needed = n * (least / (1 + least)) - 1e-9
    # judged as they meet, and only at the rarest piece they share, so pairs are neither kept nor compared twice
    return (by_rarity(spread[0], "left").join(by_rarity(spread[1], "right"), "piece")
            .where((F.least("left_n", "right_n") >= needed) & (bound >= needed) & (F.size(common) >= needed))
            .where((F.get(common, F.lit(0)) == F.col("piece")) & (similarity >= least))
            .select("left", "right", similarity.alias("similarity")))


def name_suggestions(unmatched: DataFrame, population: DataFrame) -> DataFrame:
    """``source, key, municipality, similarity`` for ``unmatched(source, key)`` and all population names like them."""
    found = similar_names(unmatched.select("key"), population.select("municipality"))
    return unmatched.join(found.withColumnsRenamed({"left": "key", "right": "municipality"}), "key").select(
        "source", "key", "municipality", "similarity")


def unmatched_everywhere(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``source, key`` of names without a population row in shares, indicators, invoices and elections."""
    listed = read_table(spark, tables_dir, "population_wide").select(key_upper_trim(F.col("municipality")).alias("key"))

    def missing(names: DataFrame, column: str, source: str) -> DataFrame:
        keys = names.select(column).distinct().select(key_upper_trim(F.col(column)).alias("key")).distinct()
        return keys.join(listed, "key", "left_anti").select(F.lit(source).alias("source"), "key")

    return (unmatched_names_job(spark, tables_dir).select("source", "key")
            .union(missing(load_invoices(spark, tables_dir), "municipality", "invoices"))
            .union(missing(load_seats(spark, tables_dir), "municipality_name", "elections")).where("key IS NOT NULL"))


# ---------------------------------------------------------------- jobs


def name_suggestions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggestions for the unmatched names of all sources, which are saved first since the search reads them several times."""
    unmatched = save_and_reload(unmatched_everywhere(spark, tables_dir), stage_path(spark, tables_dir, "name_suggestions", "unmatched"))
    return name_suggestions(unmatched, read_table(spark, tables_dir, "population_wide"))
