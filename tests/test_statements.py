"""Every job with a DuckDB statement returns the same rows as the statement,
on the sf0.01 tables and on the copy with nulls, repeated rows and keys."""

import duckdb
import pytest

from panelspark.plans import elections, full_names, indicators, invoices, loyalty, population, revenue, shares, study, suggestions
from panelspark.plans.statements import STATEMENTS
from tests.compare import diff_rows

JOBS = {
    "market_share": invoices.market_share_job,
    "supplier_ranking": invoices.supplier_ranking_job,
    "watchlist_shares": invoices.watchlist_shares_job,
    "market_share_report": invoices.market_share_report_job,
    "supplier_retention": invoices.supplier_retention_job,
    "merged_buyer_spend": invoices.merged_buyer_spend_job,
    "staffing_lines": invoices.staffing_lines_job,
    "clean_mixed_locale_amounts": invoices.clean_amounts_job,
    "invoice_ingest": invoices.invoice_ingest_job,
    "invoice_revenue_audit": invoices.invoice_revenue_audit_job,
    "revenue_by_grain": invoices.revenue_by_grain_job,
    "invoice_repeat_audit": invoices.invoice_repeat_audit_job,
    "county_market_share": invoices.county_market_share_job,
    "staffing_spend_per_capita": loyalty.staffing_spend_per_capita_job,
    "table_roundtrip": invoices.table_roundtrip_job,
    "dedupe_keep_first": shares.dedupe_keep_first_job,
    "resolve_share": shares.resolve_share_job,
    "resolved_shares": shares.resolved_shares_job,
    "count_distinct_suppliers": shares.count_distinct_suppliers_job,
    "finite_max": shares.finite_max_job,
    "align_previous_period": shares.align_previous_period_job,
    "share_turnover": shares.share_turnover_job,
    "supplier_entries_exits": shares.supplier_entries_exits_job,
    "supplier_switches": shares.supplier_switches_job,
    "population_long": population.population_long_job,
    "panel_spine": population.panel_spine_job,
    "normalize_keys": population.normalize_keys_job,
    "population_growth": population.population_growth_job,
    "split_coded_label": indicators.split_coded_label_job,
    "normalize_year_headers": indicators.normalize_year_headers_job,
    "clean_european_numbers": indicators.clean_european_numbers_job,
    "clean_accounting_numbers": indicators.clean_accounting_numbers_job,
    "indicator_parse_audit": indicators.indicator_parse_audit_job,
    "cost_long": indicators.cost_long_job,
    "result_long": indicators.result_long_job,
    "cost_by_name": indicators.cost_by_name_job,
    "result_by_name": indicators.result_by_name_job,
    "cost_features": indicators.cost_features_job,
    "surplus_features": indicators.surplus_features_job,
    "party_blocs": elections.party_blocs_job,
    "bloc_majority": elections.bloc_majority_job,
    "majority_transition": elections.majority_transition_job,
    "loyalty_panel": loyalty.loyalty_panel_job,
    "densified_panel": loyalty.densified_panel_job,
    "analysis_sample": loyalty.analysis_sample_job,
    "sample_municipalities": loyalty.sample_municipalities_job,
    "loyalty_from_invoices": loyalty.loyalty_from_invoices_job,
    "model_table": study.model_table_job,
    "panel_index_check": study.panel_index_check_job,
    "panel_dimensions": study.panel_dimensions_job,
    "unmatched_names": study.unmatched_names_job,
    "fixed_effects_residuals": study.fixed_effects_residuals_job,
    "model_table_full_names": full_names.model_table_full_names_job,
    "revenue_rollup": revenue.revenue_rollup_job,
    "revenue_as_known": revenue.revenue_as_known_job,
    "name_suggestions": suggestions.name_suggestions_job,
}
TABLES = ("staffing_invoices", "supplier_shares", "population_wide", "health_cost_wide",
          "operating_results_wide", "council_seats")


def test_every_statement_has_a_job():
    assert set(STATEMENTS) == set(JOBS)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = str(data_root / request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_statement(spark, tables, name):
    folder, con = tables
    df = JOBS[name](spark, folder)
    got = [tuple(r) for r in df.collect()]
    rel = con.sql(STATEMENTS[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    want = rel.fetchall()
    problems = diff_rows(got, want, ordered=(name == "market_share_report"))
    assert not problems, "\n".join(problems)
