"""CSV exports: comma files with a header and ``NA`` for missing, and
semicolon files whose headers contain spaces.

Both readers take every column as text and cast what they need; no schema
inference pass over the data.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from panelspark.operators.ranking import number_rows
from panelspark.operators.reshape import year_columns


def read_comma_csv(spark: SparkSession, path: str, null_text: str = "NA") -> DataFrame:
    """Comma-separated UTF-8 with a header row and ``"`` quoting, every column as text.

    A byte-order mark before the first header and CRLF line ends are accepted, and
    quoted fields may hold line breaks, so Spark reads each file in one task.
    Every file must have the same header.  Fields that are ``null_text`` are
    null, as are empty ones without quotes; with an empty ``null_text`` no name,
    not even ``NA``, can look like a missing one.  CRLF within a field reads as LF."""
    # Spark gives empty fields without quotes the null text, so that must differ from empty text
    form = {"header": True, "sep": ",", "quote": '"', "escape": '"', "nullValue": null_text or "\0", "encoding": "UTF-8",
            "multiLine": True, "mode": "PERMISSIVE"}
    names = spark.read.csv(path, **form).columns
    schema = StructType([StructField(n, StringType()) for n in names])
    return spark.read.csv(path, schema=schema, enforceSchema=False, **form)


def column_like(df: DataFrame, name: str) -> Column:
    """The column whose header is ``name`` but for case, spaces and underscores; an error names a missing one."""
    plain = lambda header: re.sub(r"[\s_]", "", header).lower()
    for header in df.columns:
        if plain(header) == plain(name):
            return F.col("`" + header.replace("`", "``") + "`")
    raise ValueError(f"no column {name!r} among {', '.join(df.columns)}")


def read_semicolon_csv(spark: SparkSession, path: str, rename: Mapping[str, str] | None = None,
                       casts: Mapping[str, str] | None = None) -> DataFrame:
    """Semicolon-separated UTF-8, every column read as text.

    Header names keep their spaces until ``rename`` maps them; leading and
    trailing spaces of values are kept.  ``casts`` applies ``try_cast`` so a bad
    value becomes null instead of failing the load.
    """
    df = spark.read.csv(
        path,
        header=True,
        sep=";",
        quote='"',
        escape='"',
        encoding="UTF-8",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        inferSchema=False,
        mode="PERMISSIVE",
    )
    if rename:
        df = df.withColumnsRenamed(dict(rename))
    if casts:
        df = df.withColumns({c: F.col(c).try_cast(t) for c, t in casts.items()})
    return df


# Header of the semicolon election files and the names the library uses.
ELECTION_HEADERS = {"Kommunenavn": "municipality_name", "Partikode": "party_code", "Antall mandater": "seats"}


# Columns of the published supplier shares and their types.
SHARE_COLUMNS = {"municipality": "string", "year": "int", "name": "string", "revenue": "double", "total_revenue": "double",
                 "market_share": "string", "share_pct": "string"}


def read_wide_csv(spark: SparkSession, path: str, cell_type: str = "string", null_text: str = "NA") -> DataFrame:
    """Wide export: ``municipality``, then one column ``XYYYY`` per year named in the header.

    Health cost and operating results keep their cells as text, for the number
    parsers; a cell that is no ``cell_type`` becomes null."""
    df = read_comma_csv(spark, path, null_text)
    years = [F.col(f"`{c}`").try_cast(cell_type).alias(f"X{y}") for c, y in year_columns(df)]
    if not years:
        raise ValueError(f"no year columns among {', '.join(df.columns)}")
    return df.select(column_like(df, "municipality").alias("municipality"), *years)


def read_population_csv(spark: SparkSession, path: str, null_text: str = "NA") -> DataFrame:
    """Wide population export: name, then inhabitants per year."""
    return read_wide_csv(spark, path, "int", null_text)


def read_share_csv(spark: SparkSession, path: str, null_text: str = "NA") -> DataFrame:
    """Published supplier shares with ``src_line``, the line's place in file order (files by name).

    Each file is read from start to end by one task, so rows are numbered by file
    and their place in it."""
    lines = read_comma_csv(spark, path, null_text)
    place = {"_file": F.col("_metadata.file_path"), "_at": F.monotonically_increasing_id()}
    typed = lines.select(*[column_like(lines, c).try_cast(t).alias(c) for c, t in SHARE_COLUMNS.items()],
                         *[c.alias(n) for n, c in place.items()])
    return number_rows(typed, [(n, False) for n in place], "src_line").drop(*place)


def read_election_files(spark: SparkSession, path: str) -> DataFrame:
    """Election result files, one per election.

    The year comes from folders named ``election_year=YYYY``, else from the
    first four digits in each file's name.  The spaced headers are renamed and
    seats cast with failures to null."""
    df = read_semicolon_csv(spark, path, rename=ELECTION_HEADERS, casts={"seats": "int"})
    if "election_year" not in df.columns:
        df = df.withColumn("election_year", F.regexp_extract(F.col("_metadata.file_name"), "[0-9]{4}", 0))
    return df.select(F.col("election_year").try_cast("int").alias("election_year"),
                     "municipality_name", "party_code", "seats")
