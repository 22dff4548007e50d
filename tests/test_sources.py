"""Input schemas, stage round trips and CSV readers."""

import uuid

import pytest

from panelspark.plans import invoices
from panelspark.session import shared_dir, stage_path
from panelspark.sources.csv import read_comma_csv, read_election_files, read_population_csv, read_share_csv
from panelspark.sources.tables import INPUT_COLUMNS, read_table


def test_needed_columns_are_in_the_files(spark, data_root):
    for scale in ("sf0.01", "odd"):
        for name, columns in INPUT_COLUMNS.items():
            assert read_table(spark, str(data_root / scale), name).columns == list(columns), (scale, name)


def test_table_roundtrip_replaces_earlier_copy(spark, sf001):
    first = invoices.table_roundtrip_job(spark, sf001)
    n = first.count()
    second = invoices.table_roundtrip_job(spark, sf001)
    assert second.count() == n
    again = spark.read.parquet(stage_path(spark, sf001, "table_roundtrip", "market_share"))
    assert again.count() == n
    assert [f.dataType for f in again.schema] == [f.dataType for f in invoices.market_share_job(spark, sf001).schema]


def _folder(spark) -> str:
    return f"{shared_dir(spark)}/panelspark/test-csv-{uuid.uuid4().hex}"


def test_comma_csv_with_bom_crlf_and_na(spark):
    path = _folder(spark) + "/pop.csv"
    # made-up municipality names: quoted comma, Nordic letters, ' - ' name, county in parentheses
    text = ("\ufeffmunicipality,X2017,X2018\r\n"
            "\"Ås, kommune\",1,NA\r\n"
            "Våler (Innlandet),0,5\r\n"
            "Unjárga - Nesseby,7,8")
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.option("lineSep", "\r\n").text(path)
    rows = {r.municipality: (r.X2017, r.X2018) for r in read_population_csv(spark, path).collect()}
    assert rows == {"Ås, kommune": (1, None), "Våler (Innlandet)": (0, 5), "Unjárga - Nesseby": (7, 8)}


def test_quoted_line_breaks_and_null_text(spark, tmp_path):
    # made-up supplier names that hold a line break, a quote and the text NA
    (tmp_path / "a.csv").write_bytes(b'Municipality,Year,Name,Revenue,TotalRevenue,MarketShare,SharePct\r\n'
                                     b'Aa,2019,"one\r\ntwo, ""three""",1,2,"","0,5"\r\nAa,2019,NA,x,,,\r\n')
    rows = lambda **how: [tuple(r) for r in read_share_csv(spark, f"file:{tmp_path}", **how).orderBy("src_line").collect()]
    assert rows(null_text="") == [("Aa", 2019, 'one\ntwo, "three"', 1.0, 2.0, "", "0,5", 1), ("Aa", 2019, "NA", None, None, None, None, 2)]
    assert [r[2] for r in rows()] == ['one\ntwo, "three"', None]


def test_missing_columns_stop_the_readers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Municipality,Year,Name,Revenue,TotalRevenue,MarketShare\nAa,2019,x,1,2,3\n")
    (tmp_path / "b.csv").write_text("Name,2019\nAa,5\n")
    with pytest.raises(ValueError, match="share_pct"):
        read_share_csv(spark, f"file:{tmp_path}/a.csv")
    with pytest.raises(ValueError, match="municipality"):
        read_population_csv(spark, f"file:{tmp_path}/b.csv")
    with pytest.raises(Exception, match="(?i)header"):  # one of several files differs
        read_comma_csv(spark, f"file:{tmp_path}").collect()


def test_semicolon_election_files(spark):
    root = _folder(spark)
    files = {2015: 'Kommunenavn;Partikode;Antall mandater\nAa;" H";3\nAa;A;\n"B;b";SP;2',
             2019: 'Kommunenavn;Partikode;Antall mandater\nAa;FrP;x'}
    for year, text in files.items():
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(f"{root}/election_year={year}")
    got = sorted(tuple(r) for r in read_election_files(spark, root).collect())
    assert got == sorted([(2015, "Aa", " H", 3), (2015, "Aa", "A", None), (2015, "B;b", "SP", 2),
                          (2019, "Aa", "FrP", None)])


def test_election_files_with_the_year_in_their_name(spark, tmp_path):
    for year, seats in ((2015, 3), (2019, 4)):
        (tmp_path / f"valg_{year}.csv").write_text(f"Kommunenavn;Partikode;Antall mandater\nAa;H;{seats}\n")
    got = sorted(tuple(r) for r in read_election_files(spark, f"file:{tmp_path}").collect())
    assert got == [(2015, "Aa", "H", 3), (2019, "Aa", "H", 4)]


def test_share_lines_keep_file_order_across_splits(spark, tmp_path):
    names = [f"supplier {i * 7919 % 1000}" for i in range(1000)]
    rows = [f"Aa,2019,{n},1.5,NA,0.5,NA" for n in names]
    for at, part in enumerate((rows[:300], rows[300:])):
        head = "municipality,year,name,revenue,total_revenue,market_share,share_pct"
        (tmp_path / f"part-{at}.csv").write_text("\n".join([head, *part]) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        lines = read_share_csv(spark, f"file:{tmp_path}").orderBy("src_line").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r.name for r in lines] == names and [r.src_line for r in lines] == list(range(1, 1001))
    assert tuple(lines[0])[:7] == ("Aa", 2019, "supplier 0", 1.5, None, "0.5", None)


def test_typed_invoices_keep_every_line(spark, sf001):
    typed = invoices.invoice_ingest_job(spark, sf001)
    assert [f.name for f in typed.schema][:3] == ["name", "year", "municipality"]
    assert typed.schema["year"].dataType.simpleString() == "int"
    assert typed.count() == read_table(spark, sf001, "staffing_invoices").count()


def test_command_line_runs_a_job(spark, sf001, capsys):
    from panelspark.__main__ import available_jobs, main
    assert {"market_share", "loyalty_panel", "study_estimates"} <= set(available_jobs())
    out = _folder(spark) + "/shares"
    assert main(["market_share", sf001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == invoices.market_share_job(spark, sf001).count()
    assert main(["--list"]) == 0
    assert "loyalty_panel" in capsys.readouterr().out
