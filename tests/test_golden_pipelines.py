"""Hand-derived cases for the loyalty panel, cost and surplus features and
majority transitions, on small tables built here."""

import math

import pytest

from panelspark.plans.elections import majority_transition
from panelspark.plans.indicators import (cost_by_name, cost_features, cost_long, result_by_name, result_long,
                                         surplus_features)
from panelspark.plans.loyalty import analysis_sample, panel_from_lines, published_share_lines
from panelspark.plans.population import population_long

YEARS = list(range(2017, 2025))
SHARE_SCHEMA = ("municipality string, year int, name string, revenue double, total_revenue double, "
                "market_share string, share_pct string, src_line bigint")


def _population(spark, names):
    schema = "municipality string, " + ", ".join(f"X{y} int" for y in YEARS)
    return spark.createDataFrame([(n, *[1000] * len(YEARS)) for n in names], schema)


def test_loyalty_one_entity(spark):
    shares = {2017: {"a": 0.6, "b": 0.4}, 2018: {"a": 0.7, "c": 0.3}, 2019: {"a": 0.7, "c": 0.3},
              2021: {"b": 1.0}, 2022: {"c": 1.0}}
    rows, line = [], 0
    for y, dist in shares.items():
        for name, s in dist.items():
            line += 1
            rows.append(("ALPHA", y, name, s * 100, 100.0, str(s), None, line))
    # a later repeat of a key with other values must be dropped, not summed
    rows.append(("alpha ", 2017, "a", 1.0, 100.0, "0.01", None, 99))
    raw = spark.createDataFrame(rows, SHARE_SCHEMA)
    panel = panel_from_lines(published_share_lines(raw), population_long(_population(spark, ["Alpha"])))
    got = {r.year: r for r in panel.collect()}
    expected = {  # year: suppliers, change, tvd, loyalty, masked
        2017: (2, None, 0.5, 0.5, None), 2018: (2, 0, 0.4, 0.6, 0.6), 2019: (2, 0, 0.0, 1.0, 1.0),
        2020: (0, -2, 0.5, 0.5, None), 2021: (1, 1, 0.5, 0.5, None), 2022: (1, 0, 1.0, 0.0, 0.0),
        2023: (0, -1, 0.5, 0.5, None), 2024: (0, 0, None, None, None),
    }
    assert sorted(got) == YEARS
    for y, (n, d, tvd, loy, masked) in expected.items():
        r = got[y]
        assert r.municipality == "ALPHA"
        assert (r.num_suppliers, r.delta_num_suppliers) == (n, d), y
        for value, want in ((r.tvd, tvd), (r.loyalty, loy), (r.loyalty_adj, masked)):
            assert (value is None) if want is None else value == pytest.approx(want), (y, value, want)
        assert r.log_num_suppliers == pytest.approx(math.log1p(n))
        assert r.revenue_per_capita == pytest.approx(r.total_revenue / 1000)
    sample = analysis_sample(panel).collect()
    assert sorted(r.year for r in sample) == [2018, 2019, 2022]


def test_shares_off_the_spine_drop_and_spine_stays(spark):
    raw = spark.createDataFrame([("GHOST", 2018, "a", 1.0, 1.0, "1", None, 1)], SHARE_SCHEMA)
    panel = panel_from_lines(published_share_lines(raw), population_long(_population(spark, ["Alpha", "Beta"])))
    rows = panel.collect()
    assert len(rows) == 16 and {r.municipality for r in rows} == {"ALPHA", "BETA"}
    assert all(r.num_suppliers == 0 and r.tvd is None for r in rows)


def _wide(spark, rows):
    schema = "municipality string, " + ", ".join(f"X{y} string" for y in range(2017, 2024))
    return spark.createDataFrame(rows, schema)


def test_cost_features_one_entity(spark):
    wide = _wide(spark, [("0101 Alpha", "100", "110", ".", "130", "0", "50", "40"),
                         ("Heile landet", "1", "1", "1", "1", "1", "1", "1")])
    got = {r.year: r for r in cost_features(cost_by_name(cost_long(wide))).collect()}
    expected = {2017: (100, None, None, None, None), 2018: (110, 10, 0.1, 0.1, None),
                2019: (None, None, None, None, 7.071068), 2020: (130, None, None, None, 14.142136),
                2021: (0, -130, -1, 1, 91.923882), 2022: (50, 50, None, None, 65.574385),
                2023: (40, -10, -0.2, 0.2, 26.457513)}
    assert sorted(got) == list(expected)
    for y, want in expected.items():
        r = got[y]
        for value, w in zip((r.total_cost, r.hcpi_diff, r.hcpi_pct, r.hcpi_change, r.hcpi_vol3), want):
            assert (value is None) if w is None else value == pytest.approx(w, rel=1e-6), (y, value, w)
        assert r.mun_key == "alpha"


def test_surplus_two_codes_one_name(spark):
    schema = "municipality string, " + ", ".join(f"X{y} string" for y in range(2017, 2022))
    wide = spark.createDataFrame([("0101 Alpha (-2019)", "2,5", "(1,2)", "0,0", ".", "-0,5"),
                                  ("3001 Alpha", ".", ".", ".", ".", "0")], schema)
    got = {r.year: r for r in surplus_features(result_by_name(result_long(wide))).collect()}
    expected = {2017: (2.5, 1, 1, None), 2018: (-1.2, 0, 0, 1), 2019: (1.0, 1, 1, 0),
                2020: (0.0, 0, 1, 1), 2021: (0.5, 1, 1, 0)}
    for y, (total, s, ge0, lag) in expected.items():
        r = got[y]
        assert (r.total_value, r.surplus, r.surplus_ge0, r.surplus_lag1) == (pytest.approx(total), s, ge0, lag), y


def test_cost_all_missing_stays_missing(spark):
    wide = _wide(spark, [("0101 Alpha", ".", "..", ":", "", None, "1 000", "2.000,5"),
                         ("0102 Alpha", ".", "5", ".", ".", ".", ".", ".")])
    got = {r.year: r for r in cost_by_name(cost_long(wide)).collect()}
    assert got[2017].total_cost is None and got[2017].n_labels == 2 and got[2017].n_values == 0
    assert got[2018].total_cost == 5.0
    assert got[2022].total_cost == 1000.0 and got[2023].total_cost == 2000.5


def test_majority_transitions(spark):
    rows = [
        (2015, "Aa", "A", 10), (2015, "Aa", "H", 5), (2019, "AA", "A", 4), (2019, "AA", "H", 9),
        (2015, "Bb", "H", 6), (2015, "Bb", "SV", 2), (2019, "Bb", "SP", 7), (2019, "Bb", "V", 1),
        (2015, "Cc", "A", 3), (2015, "Cc", "H", 3), (2019, "Cc", "LOCAL", 9),
        (2015, "Dd", "A", 2), (2015, "Dd", "H", 1), (2015, "Dd", "LOCAL", 20),
        (2015, "Ee", "A", 5), (2015, "Ee", "FRP", 9), (2019, "Ee", "A", 5), (2019, "Ee", "H", 5),
        (2019, "Ff", "A", 5), (2015, "Gg", "A", 0), (2015, "Gg", "H", None), (2015, "Gg", "H", 1),
    ]
    seats = spark.createDataFrame(rows, "election_year int, municipality_name string, party_code string, seats int")
    got = {r.municipality_name: (r.majority_before, r.majority_after, r.change_majority)
           for r in majority_transition(seats).collect()}
    assert got == {
        "AA": ("Left", "Right", "Left_to_Right"), "BB": ("Right", "Left", "Right_to_Left"),
        "CC": ("Other", "Other", "NoChange"), "DD": ("Left", None, "Unclear"),
        "EE": ("Left", "Other", "Unclear"), "GG": ("Right", None, "Unclear"),
    }


def test_repeat_audit(spark):
    import datetime as dt

    from panelspark.plans.invoices import EXPORT_COLUMNS, repeat_audit

    def line(year, revenue, at):
        values = {c: f"{c}-x" for c in EXPORT_COLUMNS}
        values.update(year=year, revenue=revenue, name=f"S{year}{revenue}")
        return (*[values[c] for c in EXPORT_COLUMNS], dt.datetime(2020, 1, at))

    rows = [line("2018", "100", 1), line("2018", "100", 1), line("2018", "100", 2), line("2018", "50,5", 1),
            line("2019", None, 1), line("2019", None, 1), line("2019", None, 1)]
    schema = ", ".join(f"{c} string" for c in EXPORT_COLUMNS) + ", extracted_at timestamp_ntz"
    got = {r.year: tuple(r)[1:] for r in repeat_audit(spark.createDataFrame(rows, schema)).collect()}
    assert got == {2018: (4, 2, 1, 1, 1, 200.0), 2019: (3, 1, 2, 0, 0, 0.0)}


def test_merged_buyer_spend(spark):
    import datetime as dt

    from panelspark.plans.invoices import EXPORT_COLUMNS, merged_buyer_spend

    def line(year, original, new, buyer, revenue):
        values = {c: None for c in EXPORT_COLUMNS}
        values.update(year=year, original_municipality_id=original, new_municipality_id=new,
                      municipality=buyer, revenue=revenue, main_area="Bemanning", name="S")
        return (*[values[c] for c in EXPORT_COLUMNS], dt.datetime(2020, 1, 1))

    # made-up merger: codes 0101 and 0102 merged into 3001 in 2020
    rows = [line("2019", "0101", "3001", "ALFA", "100"), line("2019", "0102", "3001", "BETA", "50"),
            line("2019", "3001", "3001", "ALFA", "1"), line("2020", "3001", "3001", "ALFA-BETA", "200"),
            line("2021", "3001", "3001", "ALFA-BETA", "kr 10"), line("2021", "3001", "3001", "Alfa-Beta", "5"),
            line("2018", "0200", "0200", "GAMMA", "7")]
    schema = ", ".join(f"{c} string" for c in EXPORT_COLUMNS) + ", extracted_at timestamp_ntz"
    got = {(r.municipality_id, r.year): tuple(r) for r in merged_buyer_spend(spark.createDataFrame(rows, schema)).collect()}
    assert got[("3001", 2019)] == ("3001", "ALFA-BETA", 2019, 151.0, 150.0, 3)
    assert got[("3001", 2021)] == ("3001", "ALFA-BETA", 2021, 15.0, 0.0, 1)
    assert got[("0200", 2018)] == ("0200", None, 2018, 7.0, 0.0, 1)
