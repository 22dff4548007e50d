"""Physical-plan checks: everything stays JVM-side, no cartesian products,
filters reach the scan, and the key plans shuffle no more than designed."""

import pytest

from panelspark.plans import elections, indicators, invoices, loyalty, population, shares, study

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _builders(spark, folder):
    def lines():
        return invoices.staffing_lines(invoices.load_invoices(spark, folder))

    def pop():
        return population.load_population_long(spark, folder)

    def panel():
        return loyalty.panel_from_lines(loyalty.published_share_lines(shares.load_shares(spark, folder)), pop())

    return {
        "market_share": lambda: invoices.market_share(lines()),
        "supplier_totals": lambda: invoices.market_share(lines()).groupBy("name").sum("revenue"),
        "county_market_share": lambda: invoices.county_market_share(lines()),
        "spend_per_capita": lambda: invoices.spend_per_capita(lines(), population.keyed_population(pop())),
        "loyalty_panel": panel,
        "loyalty_from_invoices": lambda: loyalty.panel_from_lines(
            loyalty.invoice_share_lines(invoices.market_share(lines())), pop()),
        "entries_exits": lambda: shares.supplier_entries_exits_job(spark, folder),
        "cost_features": lambda: indicators.cost_features_frame(spark, folder),
        "surplus_features": lambda: indicators.surplus_features_frame(spark, folder),
        "majority_transition": lambda: elections.majority_transition(elections.load_seats(spark, folder)),
        "model_table": lambda: study.model_table(loyalty.analysis_sample(panel()),
                                                 indicators.surplus_features_frame(spark, folder),
                                                 indicators.cost_features_frame(spark, folder)),
    }


@pytest.fixture(scope="module")
def plans(spark, sf001):
    return {name: _plan(build()) for name, build in _builders(spark, sf001).items()}


def test_no_python_or_cartesian_operators(plans):
    for name, plan in plans.items():
        for op in FORBIDDEN:
            assert op not in plan, f"{name} uses {op}"


def test_sector_filter_and_pruning_reach_the_scan(plans):
    plan = plans["market_share"]
    assert "PushedFilters: [IsNotNull(main_area), EqualTo(main_area,Bemanning)]" in plan
    assert "ReadSchema: struct<name:string,year:string,municipality:string,revenue:string,main_area:string>" in plan


def test_exchange_counts(plans):
    # market share: one partial-aggregating exchange on the fact table, one on its aggregate
    assert plans["market_share"].count("Exchange hashpartitioning") == 2
    # loyalty panel: keep-first exchange, then one exchange per input on the municipality key
    assert plans["loyalty_panel"].count("Exchange hashpartitioning") == 3
