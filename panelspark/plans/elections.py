"""Council elections: party blocs, the majority bloc per municipality and the
change of majority between two elections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.blocs import LEFT_PARTIES, RIGHT_PARTIES, majority_label, party_bloc
from panelspark.operators.reshape import pivot_fill_zero
from panelspark.sources.tables import read_table


def party_blocs(seats: DataFrame, left: Sequence[str] = LEFT_PARTIES,
                right: Sequence[str] = RIGHT_PARTIES) -> DataFrame:
    return seats.select("election_year", "municipality_name", "party_code", "seats",
                        party_bloc("party_code", left, right).alias("bloc"))


def bloc_majority(seats: DataFrame, left: Sequence[str] = LEFT_PARTIES,
                  right: Sequence[str] = RIGHT_PARTIES) -> DataFrame:
    """Seats per bloc and the majority per (election, name as written).

    Only lines with seats > 0 count; the blocs are pivoted with given values,
    so absent blocs are 0 and no pass discovers the categories."""
    lines = party_blocs(seats.where(F.col("seats") > 0), left, right)
    wide = pivot_fill_zero(lines, ["election_year", "municipality_name"], "bloc",
                           ["Left", "Right", "Other"], "seats",
                           ["left_seats", "right_seats", "other_seats"])
    return wide.select(
        "election_year", "municipality_name",
        *[F.col(c).cast("bigint").alias(c) for c in ("left_seats", "right_seats", "other_seats")],
        majority_label("left_seats", "right_seats").alias("majority"),
    )


def majority_change() -> Column:
    """Class of the change from ``majority_before`` to ``majority_after``."""
    before, after = F.col("majority_before"), F.col("majority_after")
    return (
        F.when((before == "Left") & (after == "Right"), F.lit("Left_to_Right"))
        .when((before == "Right") & (after == "Left"), F.lit("Right_to_Left"))
        .when(before == after, F.lit("NoChange"))
        .otherwise(F.lit("Unclear"))
    ).alias("change_majority")


def majority_transition(seats: DataFrame, before: int = 2015, after: int = 2019,
                        left: Sequence[str] = LEFT_PARTIES, right: Sequence[str] = RIGHT_PARTIES) -> DataFrame:
    """Majority of the earlier election joined to the later one on the
    upper-cased name; several matches give several rows."""
    majorities = bloc_majority(seats.where(F.col("election_year").isin(before, after)), left, right)
    b = majorities.where(F.col("election_year") == before).select(
        F.upper("municipality_name").alias("municipality_name"), F.col("majority").alias("majority_before"))
    a = majorities.where(F.col("election_year") == after).select(
        F.upper("municipality_name").alias("municipality_name"), F.col("majority").alias("majority_after"))
    joined = b.join(a, "municipality_name", "left")
    return joined.select("municipality_name", "majority_before", "majority_after", majority_change())


def majority_changes(seats: DataFrame) -> DataFrame:
    """``majority_transition`` from every election in ``seats`` to the next later one."""
    years = F.array_sort(F.collect_set("election_year"))
    pairs = seats.agg(years.alias("years")).select(F.explode(F.transform("years", lambda year, i: F.struct(
        year.alias("election_before"), F.get("years", i + 1).alias("election_after")))).alias("pair")).select("pair.*")
    majorities = bloc_majority(seats).withColumn("municipality_name", F.upper("municipality_name"))
    before = majorities.select(F.col("election_year").alias("election_before"), "municipality_name",
                               F.col("majority").alias("majority_before"))
    after = majorities.select(F.col("election_year").alias("election_after"), "municipality_name",
                              F.col("majority").alias("majority_after"))
    return (before.join(pairs.where("election_after IS NOT NULL"), "election_before")
            .join(after, ["election_after", "municipality_name"], "left")
            .select("election_before", "election_after", "municipality_name", "majority_before", "majority_after", majority_change()))


def load_seats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "council_seats")


def party_blocs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return party_blocs(load_seats(spark, tables_dir))


def bloc_majority_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bloc_majority(load_seats(spark, tables_dir))


def majority_transition_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return majority_transition(load_seats(spark, tables_dir))
