"""DuckDB statements restating each job, keyed by query name.

Each statement reads the input tables as views under their own names and
returns the rows the job returns.  The test suite runs them next to the Spark
jobs and compares the results; they are not used by the jobs themselves.
Model fits report p-values from distributions DuckDB lacks; they are checked
against NumPy instead and only their residuals have a statement here.
"""

from __future__ import annotations

from panelspark.plans.invoices import DEFAULT_WATCHLIST, EXPORT_COLUMNS
from panelspark.plans.sql_fragments import (accounting_ctes, amount_ctes, cost_features_ctes, cost_long_ctes,
                                            european_value, label_parts, lower_squish, market_share_ctes,
                                            model_ctes, panel_ctes, population_ctes, result_long_ctes, sample_ctes,
                                            share_lines_ctes, staffing_ctes, status, surplus_features_ctes,
                                            upper_trim, wide_long, year_int)


def _with(ctes: str, select: str) -> str:
    return f"WITH {ctes.strip().lstrip(',')}\n{select}\n"


MARKET_SHARE_SQL = _with(market_share_ctes(), "SELECT * FROM market_share")

SUPPLIER_RANKING_SQL = _with(market_share_ctes(), """
SELECT name, total_revenue, CAST(row_number() OVER (ORDER BY total_revenue DESC, name) AS INTEGER) AS rank
FROM (SELECT name, SUM(revenue) AS total_revenue FROM market_share GROUP BY name)""")

_WATCHLIST = ", ".join("'" + n.replace("'", "''") + "'" for n in DEFAULT_WATCHLIST)
WATCHLIST_SHARES_SQL = _with(market_share_ctes(), f"SELECT * FROM market_share WHERE name IN ({_WATCHLIST})")

SUPPLIER_RETENTION_SQL = _with(market_share_ctes() + """,
cur AS (SELECT DISTINCT name, year, municipality FROM market_share),
prev AS (SELECT DISTINCT name, year + 1 AS year, municipality FROM market_share),
pairs AS (SELECT COALESCE(c.name, p.name) AS name, COALESCE(c.year, p.year) AS year,
                 c.year IS NOT NULL AS now, p.year IS NOT NULL AS before
          FROM cur c FULL JOIN prev p ON c.name = p.name AND c.year = p.year AND c.municipality = p.municipality)""", """
SELECT name, year, won AS buyers_won, lost AS buyers_lost, kept AS buyers_kept,
       CASE WHEN kept + lost > 0 THEN kept / (kept + lost) END AS retention
FROM (SELECT name, year, COUNT(*) FILTER (WHERE now AND NOT before) AS won,
             COUNT(*) FILTER (WHERE before AND NOT now) AS lost, COUNT(*) FILTER (WHERE now AND before) AS kept
      FROM pairs GROUP BY ALL)""")

MERGED_BUYER_SPEND_SQL = _with(staffing_ctes() + f""",
base AS (SELECT new_municipality_id AS municipality_id, {year_int('year')} AS year, municipality,
                original_municipality_id <> new_municipality_id AS absorbed, original_municipality_id, amount
         FROM staffing),
names AS (SELECT municipality_id, municipality AS buyer FROM (
            SELECT municipality_id, municipality, COUNT(*) AS n FROM base WHERE year >= 2020 GROUP BY ALL)
          QUALIFY row_number() OVER (PARTITION BY municipality_id ORDER BY n DESC, municipality) = 1),
spend AS (SELECT municipality_id, year, COALESCE(SUM(amount), 0.0) AS spend,
                 COALESCE(SUM(amount) FILTER (WHERE absorbed), 0.0) AS absorbed_spend,
                 COUNT(DISTINCT original_municipality_id) AS n_billed_codes
          FROM base GROUP BY ALL)""", """
SELECT s.municipality_id, n.buyer, s.year, s.spend, s.absorbed_spend, s.n_billed_codes
FROM spend s LEFT JOIN names n ON n.municipality_id = s.municipality_id""")

MARKET_SHARE_REPORT_SQL = _with(market_share_ctes(), """
SELECT * FROM market_share ORDER BY year, municipality, market_share DESC NULLS LAST, name""")

STAFFING_LINES_SQL = "SELECT * FROM staffing_invoices WHERE main_area = 'Bemanning'\n"

CLEAN_MIXED_LOCALE_AMOUNTS_SQL = _with(
    "all_lines AS (SELECT revenue FROM staffing_invoices)," + amount_ctes("all_lines", "parsed"),
    "SELECT revenue, amount, amount_status AS status FROM parsed")

_TYPED = "typed_src AS (SELECT * FROM staffing_invoices)," + amount_ctes("typed_src", "typed")
INVOICE_INGEST_SQL = _with(_TYPED, f"""
SELECT name, {year_int('year')} AS year, municipality, county, function_area, main_area, amount, amount_status,
       CASE WHEN regexp_matches(num_invoices, '^[0-9]+$') THEN TRY_CAST(num_invoices AS INTEGER) END AS num_invoices,
       COALESCE(corporate_group, '') AS corporate_group, org_number, extracted_at
FROM typed""")

INVOICE_REVENUE_AUDIT_SQL = _with(_TYPED, f"""
SELECT {year_int('year')} AS year, amount_status, COUNT(*) AS n_lines, COALESCE(SUM(amount), 0.0) AS amount_sum
FROM typed GROUP BY ALL""")

_EXPORT_COLS = ", ".join(EXPORT_COLUMNS)
INVOICE_REPEAT_AUDIT_SQL = _with(f"""
per_export AS (SELECT {_EXPORT_COLS}, extracted_at, COUNT(*) AS c FROM staffing_invoices GROUP BY ALL),
per_line_src AS (SELECT {_EXPORT_COLS}, SUM(c) AS n, COUNT(*) AS k FROM per_export GROUP BY ALL),""" + amount_ctes("per_line_src", "per_line"), f"""
SELECT {year_int('year')} AS year, CAST(SUM(n) AS BIGINT) AS n_lines, COUNT(*) AS n_distinct_lines,
       CAST(SUM(n) - SUM(k) AS BIGINT) AS exact_repeats,
       COUNT(*) FILTER (WHERE k > 1) AS reexported_lines, CAST(SUM(k - 1) AS BIGINT) AS extra_exports,
       COALESCE(SUM(amount * (n - 1)), 0.0) AS repeat_amount
FROM per_line GROUP BY 1""")

REVENUE_BY_GRAIN_SQL = _with(staffing_ctes(), f"""
SELECT name, {year_int('year')} AS year, municipality, function_area, county,
       COALESCE(SUM(amount), 0.0) AS revenue, COUNT(*) AS n_lines
FROM staffing GROUP BY ALL""")

COUNTY_MARKET_SHARE_SQL = _with(staffing_ctes(), f"""
SELECT county, year, name, revenue, county_total,
       CASE WHEN county_total <> 0 THEN revenue / county_total END AS share
FROM (SELECT *, SUM(revenue) OVER (PARTITION BY county, year) AS county_total
      FROM (SELECT county, {year_int('year')} AS year, name, COALESCE(SUM(amount), 0.0) AS revenue
            FROM staffing GROUP BY ALL))""")

STAFFING_SPEND_PER_CAPITA_SQL = _with(staffing_ctes() + ",\n" + population_ctes(), f"""
SELECT p.municipality_key, p.year, COALESCE(s.spend, 0.0) AS spend, p.inhabitants,
       CASE WHEN p.inhabitants > 0 THEN COALESCE(s.spend, 0.0) / p.inhabitants END AS spend_per_capita
FROM pop_keyed p LEFT JOIN (
    SELECT {upper_trim('municipality')} AS municipality_key, {year_int('year')} AS year,
           COALESCE(SUM(amount), 0.0) AS spend FROM staffing GROUP BY ALL) s
  ON s.municipality_key = p.municipality_key AND s.year = p.year""")

DEDUPE_KEEP_FIRST_SQL = _with(share_lines_ctes(), """
SELECT municipality_key, year, name, municipality, revenue, total_revenue, market_share, share_pct, src_line FROM kept""")

RESOLVE_SHARE_SQL = _with(share_lines_ctes(), """
SELECT src_line, share_raw, CASE WHEN share_raw IS NOT NULL THEN least(greatest(share_raw, 0.0), 1.0) END AS share
FROM share_lines""")

RESOLVED_SHARES_SQL = _with(share_lines_ctes(), "SELECT municipality_key, year, name, share FROM resolved")

COUNT_DISTINCT_SUPPLIERS_SQL = _with(share_lines_ctes(), """
SELECT municipality_key, year,
       COUNT(DISTINCT name) + MAX(CASE WHEN name IS NULL THEN 1 ELSE 0 END) AS num_suppliers
FROM kept GROUP BY ALL""")

FINITE_MAX_SQL = _with(share_lines_ctes(), """
SELECT municipality_key, year, MAX(CASE WHEN isfinite(total_revenue) THEN total_revenue END) AS total_revenue
FROM kept GROUP BY ALL""")

_ALIGNED = share_lines_ctes() + """,
cur AS (SELECT municipality_key, year, name, COALESCE(share, 0.0) AS s FROM resolved),
prev AS (SELECT municipality_key, year + 1 AS year, name, COALESCE(share, 0.0) AS s FROM resolved),
aligned AS (SELECT COALESCE(c.municipality_key, p.municipality_key) AS municipality_key,
                   COALESCE(c.year, p.year) AS year, COALESCE(c.name, p.name) AS name,
                   COALESCE(c.s, 0.0) AS share_t, COALESCE(p.s, 0.0) AS share_tm1
            FROM cur c FULL JOIN prev p ON c.municipality_key = p.municipality_key AND c.year = p.year
                 AND c.name IS NOT DISTINCT FROM p.name)"""

ALIGN_PREVIOUS_PERIOD_SQL = _with(_ALIGNED, "SELECT * FROM aligned")

SHARE_TURNOVER_SQL = _with(_ALIGNED, """
SELECT municipality_key, year, tvd, least(greatest(1.0 - tvd, 0.0), 1.0) AS loyalty
FROM (SELECT municipality_key, year, 0.5 * SUM(abs(share_t - share_tm1)) AS tvd FROM aligned GROUP BY ALL)""")

SUPPLIER_SWITCHES_SQL = _with(_ALIGNED + """,
changed AS (SELECT municipality_key, year, name, share_t - share_tm1 AS change FROM aligned),
totals AS (SELECT municipality_key, year, greatest(SUM(greatest(change, 0.0)), SUM(greatest(-change, 0.0))) AS larger
           FROM changed GROUP BY ALL),
revenue AS (SELECT municipality_key, year, MAX(CASE WHEN isfinite(total_revenue) THEN total_revenue END) AS total
            FROM kept GROUP BY ALL)""", """
SELECT l.year, l.name AS from_supplier, g.name AS to_supplier, COUNT(*) AS num_municipalities,
       SUM(-l.change * g.change / larger) AS moved_share, SUM(-l.change * g.change / larger * COALESCE(total, 0.0)) AS moved_revenue
FROM changed l JOIN changed g USING (municipality_key, year) JOIN totals USING (municipality_key, year)
     LEFT JOIN revenue USING (municipality_key, year)
WHERE l.change < 0 AND g.change > 0 GROUP BY ALL""")

SUPPLIER_ENTRIES_EXITS_SQL = _with(share_lines_ctes() + """,
cur AS (SELECT DISTINCT municipality_key, year, name FROM kept),
prev AS (SELECT DISTINCT municipality_key, year + 1 AS year, name FROM kept),
pairs AS (SELECT COALESCE(c.municipality_key, p.municipality_key) AS municipality_key,
                 COALESCE(c.year, p.year) AS year, c.year IS NOT NULL AS now, p.year IS NOT NULL AS before
          FROM cur c FULL JOIN prev p ON c.municipality_key = p.municipality_key AND c.year = p.year
               AND c.name IS NOT DISTINCT FROM p.name)""", """
SELECT municipality_key, year, COUNT(*) FILTER (WHERE now AND NOT before) AS entrants,
       COUNT(*) FILTER (WHERE before AND NOT now) AS leavers, COUNT(*) FILTER (WHERE now AND before) AS stayers
FROM pairs GROUP BY ALL""")

POPULATION_LONG_SQL = _with(population_ctes(), "SELECT * FROM pop_long")

PANEL_SPINE_SQL = _with(population_ctes(), "SELECT DISTINCT municipality_key, year FROM pop_keyed")

NORMALIZE_KEYS_SQL = f"""SELECT municipality, upper(municipality) AS key_upper, {upper_trim('municipality')} AS key_upper_trim,
       {lower_squish('municipality')} AS key_lower_squish FROM population_wide
"""

POPULATION_GROWTH_SQL = _with(population_ctes(), """
SELECT municipality, year, inhabitants, lag(inhabitants) OVER w AS inhabitants_lag1,
       inhabitants - lag(inhabitants) OVER w AS diff,
       CASE WHEN lag(inhabitants) OVER w > 0 THEN inhabitants / lag(inhabitants) OVER w - 1 END AS pct,
       abs(CASE WHEN lag(inhabitants) OVER w > 0 THEN inhabitants / lag(inhabitants) OVER w - 1 END) AS abs_pct
FROM pop_long WINDOW w AS (PARTITION BY municipality ORDER BY year)""")

_CODED, _CODE, _NAME = label_parts("municipality")
SPLIT_CODED_LABEL_SQL = f"SELECT municipality AS label, {_CODE} AS code, {_NAME} AS name FROM health_cost_wide WHERE {_CODED}\n"

NORMALIZE_YEAR_HEADERS_SQL = ("SELECT municipality, " + ", ".join(f'X{y} AS "{y}"' for y in range(2017, 2025))
                              + " FROM health_cost_wide\n")

_COST_CELLS = f"cost_cells AS (SELECT municipality AS label, CAST(year AS INTEGER) AS year, raw FROM ({wide_long('health_cost_wide', 'raw')}))"
CLEAN_EUROPEAN_NUMBERS_SQL = _with(_COST_CELLS, f"""
SELECT label, year, raw, {european_value('raw')} AS value, {status('raw', european_value('raw'))} AS status
FROM cost_cells""")

_RESULT_CELLS = (f"acc_cells AS (SELECT municipality AS label, CAST(year AS INTEGER) AS year, raw FROM ("
                 f"{wide_long('operating_results_wide', 'raw')})),{accounting_ctes('acc_cells', 'acc')}")
CLEAN_ACCOUNTING_NUMBERS_SQL = _with(_RESULT_CELLS, "SELECT label, year, raw, value, status FROM acc")

INDICATOR_PARSE_AUDIT_SQL = _with(_COST_CELLS + ",\n" + _RESULT_CELLS, f"""
SELECT source, year, status, COUNT(*) AS n_cells, COUNT(DISTINCT label) AS n_labels FROM (
  SELECT 'health_cost' AS source, label, year, {status('raw', european_value('raw'))} AS status FROM cost_cells
  UNION ALL SELECT 'operating_result', label, year, status FROM acc) GROUP BY ALL""")

COST_LONG_SQL = _with(cost_long_ctes(), "SELECT * FROM cost_long")

RESULT_LONG_SQL = _with(result_long_ctes(), "SELECT * FROM result_long")

COST_BY_NAME_SQL = _with(cost_long_ctes(), """
SELECT name, year, SUM(cost) AS total_cost, COUNT(*) AS n_labels, COUNT(cost) AS n_values FROM cost_long GROUP BY ALL""")

RESULT_BY_NAME_SQL = _with(result_long_ctes(), """
SELECT name, year, total_value, CAST(total_value > 0 AS INTEGER) AS surplus, CAST(total_value >= 0 AS INTEGER) AS surplus_ge0
FROM (SELECT name, year, round_even(COALESCE(SUM(value_adj), 0.0), 2) AS total_value FROM result_long GROUP BY ALL)""")

COST_FEATURES_SQL = _with(cost_features_ctes(), "SELECT * FROM cost_features")

SURPLUS_FEATURES_SQL = _with(surplus_features_ctes(), "SELECT * FROM surplus_features")

_BLOCS = """blocs AS (SELECT election_year, municipality_name, party_code, seats,
    CASE WHEN party_code IN ('A', 'SV', 'RØDT', 'MDG', 'SP') THEN 'Left'
         WHEN party_code IN ('H', 'FrP', 'V', 'KrF') THEN 'Right' ELSE 'Other' END AS bloc FROM council_seats),
majorities AS (SELECT election_year, municipality_name,
    COALESCE(SUM(seats) FILTER (WHERE bloc = 'Left'), 0) AS left_seats,
    COALESCE(SUM(seats) FILTER (WHERE bloc = 'Right'), 0) AS right_seats,
    COALESCE(SUM(seats) FILTER (WHERE bloc = 'Other'), 0) AS other_seats
  FROM blocs WHERE seats > 0 GROUP BY ALL),
labelled AS (SELECT *, CASE WHEN left_seats > right_seats THEN 'Left' WHEN right_seats > left_seats THEN 'Right'
                            ELSE 'Other' END AS majority FROM majorities)"""

PARTY_BLOCS_SQL = _with(_BLOCS, "SELECT * FROM blocs")

BLOC_MAJORITY_SQL = _with(_BLOCS, """
SELECT election_year, municipality_name, CAST(left_seats AS BIGINT) AS left_seats,
       CAST(right_seats AS BIGINT) AS right_seats, CAST(other_seats AS BIGINT) AS other_seats, majority FROM labelled""")

MAJORITY_TRANSITION_SQL = _with(_BLOCS, """
SELECT b.municipality_name, b.majority AS majority_before, a.majority AS majority_after,
       CASE WHEN b.majority = 'Left' AND a.majority = 'Right' THEN 'Left_to_Right'
            WHEN b.majority = 'Right' AND a.majority = 'Left' THEN 'Right_to_Left'
            WHEN b.majority = a.majority THEN 'NoChange' ELSE 'Unclear' END AS change_majority
FROM (SELECT upper(municipality_name) AS municipality_name, majority FROM labelled WHERE election_year = 2015) b
LEFT JOIN (SELECT upper(municipality_name) AS municipality_name, majority FROM labelled WHERE election_year = 2019) a
  ON a.municipality_name = b.municipality_name""")

LOYALTY_PANEL_SQL = _with(share_lines_ctes() + ",\n" + panel_ctes("resolved"), "SELECT * FROM panel")

DENSIFIED_PANEL_SQL = _with(share_lines_ctes() + ",\n" + panel_ctes("resolved"), """
SELECT municipality_key, year, num_suppliers, total_revenue, inhabitants, tvd, loyalty FROM dense""")

ANALYSIS_SAMPLE_SQL = _with(sample_ctes(), "SELECT * FROM analysis_sample")

SAMPLE_MUNICIPALITIES_SQL = _with(share_lines_ctes() + ",\n" + panel_ctes("resolved"), """
SELECT municipality, COUNT(loyalty_adj) AS n_obs FROM panel GROUP BY municipality HAVING COUNT(loyalty_adj) >= 2""")

LOYALTY_FROM_INVOICES_SQL = _with(market_share_ctes() + f""",
inv_lines AS (SELECT *, {upper_trim('municipality')} AS municipality_key FROM market_share),
inv_kept AS (SELECT * FROM inv_lines QUALIFY row_number() OVER (PARTITION BY year, municipality_key, name
             ORDER BY municipality, market_share DESC NULLS LAST, revenue) = 1),
inv_resolved AS (SELECT municipality_key, year, name, total_revenue,
    COALESCE(least(greatest(market_share, 0.0), 1.0),
             CASE WHEN total_revenue > 0 THEN least(greatest(revenue / total_revenue, 0.0), 1.0) END) AS share
    FROM inv_kept),
{panel_ctes('inv_resolved')}""", "SELECT * FROM panel")

MODEL_TABLE_SQL = _with(model_ctes(), "SELECT * FROM model_table")

PANEL_INDEX_CHECK_SQL = _with(model_ctes(), """
SELECT mun_key, year, COUNT(*) AS n_rows FROM model_table GROUP BY ALL
HAVING COUNT(*) > 1 OR mun_key IS NULL OR year IS NULL""")

PANEL_DIMENSIONS_SQL = _with(model_ctes(), """
SELECT COUNT(DISTINCT mun_key) AS n_entities, (SELECT COUNT(DISTINCT year) FROM model_table) AS n_periods,
       CAST(SUM(r) AS BIGINT) AS n_rows, MIN(r) AS min_periods, MAX(r) AS max_periods,
       COALESCE(bool_and(r = (SELECT COUNT(DISTINCT year) FROM model_table)
                         AND y = (SELECT COUNT(DISTINCT year) FROM model_table)), FALSE) AS balanced
FROM (SELECT mun_key, COUNT(*) AS r, COUNT(DISTINCT year) AS y FROM model_table GROUP BY mun_key)""")

UNMATCHED_NAMES_SQL = _with(share_lines_ctes() + ",\n" + cost_features_ctes() + ",\n" + surplus_features_ctes() + f""",
pop_upper AS (SELECT {upper_trim('municipality')} AS key FROM population_wide),
pop_lower AS (SELECT {lower_squish('municipality')} AS key FROM population_wide)""", """
SELECT 'shares' AS source, municipality_key AS key, COUNT(*) AS n_rows, MIN(year) AS first_year, MAX(year) AS last_year
FROM share_lines WHERE municipality_key NOT IN (SELECT key FROM pop_upper WHERE key IS NOT NULL) GROUP BY ALL
UNION ALL
SELECT 'health_cost', mun_key, COUNT(*), MIN(year), MAX(year)
FROM cost_features WHERE mun_key NOT IN (SELECT key FROM pop_lower WHERE key IS NOT NULL) GROUP BY ALL
UNION ALL
SELECT 'operating_result', mun_key, COUNT(*), MIN(year), MAX(year)
FROM surplus_features WHERE mun_key NOT IN (SELECT key FROM pop_lower WHERE key IS NOT NULL) GROUP BY ALL""")

# Within residuals: the three slopes solved from the entity-demeaned cross
# products by Cramer's rule, then each row's demeaned response minus its fit.
FIXED_EFFECTS_RESIDUALS_SQL = _with(model_ctes() + """,
fit_rows AS (SELECT * FROM model_table WHERE loyalty_adj IS NOT NULL AND log_num_suppliers IS NOT NULL
             AND surplus_lag1 IS NOT NULL AND hcpi_change IS NOT NULL),
dm AS (SELECT mun_key, year, loyalty_adj, AVG(loyalty_adj) OVER e AS entity_mean,
              loyalty_adj - AVG(loyalty_adj) OVER e AS y,
              log_num_suppliers - AVG(log_num_suppliers) OVER e AS x1,
              surplus_lag1 - AVG(surplus_lag1) OVER e AS x2,
              hcpi_change - AVG(hcpi_change) OVER e AS x3
       FROM fit_rows WINDOW e AS (PARTITION BY mun_key)),
s AS (SELECT SUM(x1 * x1) AS a11, SUM(x1 * x2) AS a12, SUM(x1 * x3) AS a13, SUM(x2 * x2) AS a22,
             SUM(x2 * x3) AS a23, SUM(x3 * x3) AS a33, SUM(x1 * y) AS b1, SUM(x2 * y) AS b2, SUM(x3 * y) AS b3 FROM dm),
d AS (SELECT *, a11 * (a22 * a33 - a23 * a23) - a12 * (a12 * a33 - a23 * a13) + a13 * (a12 * a23 - a22 * a13) AS det FROM s),
beta AS (SELECT (b1 * (a22 * a33 - a23 * a23) - a12 * (b2 * a33 - a23 * b3) + a13 * (b2 * a23 - a22 * b3)) / det AS g1,
                (a11 * (b2 * a33 - a23 * b3) - b1 * (a12 * a33 - a23 * a13) + a13 * (a12 * b3 - b2 * a13)) / det AS g2,
                (a11 * (a22 * b3 - b2 * a23) - a12 * (a12 * b3 - b2 * a13) + b1 * (a12 * a23 - a22 * a13)) / det AS g3
         FROM d)""", """
SELECT mun_key, year, loyalty_adj, entity_mean,
       y - (SELECT g1 FROM beta) * x1 - (SELECT g2 FROM beta) * x2 - (SELECT g3 FROM beta) * x3 AS residual
FROM dm""")

# Labels keep their notes here: each belongs to the longest population name that it begins with.
_COMPARED = lower_squish("municipality")


def _by_full_name(table: str, out: str) -> str:
    """CTE ``out``: the year cells of ``table`` whose label begins with a population name, with that ``name``."""
    return f"""{out}_labels AS (SELECT *, regexp_replace({_COMPARED}, '^[0-9]{{4}} ?', '') AS text FROM {table}
    WHERE regexp_matches({_COMPARED}, '^[0-9]{{4}}')),
{out}_owned AS (SELECT l.*, p.name FROM {out}_labels l JOIN pop_names p
    ON l.text = p.name OR (starts_with(l.text, p.name) AND regexp_matches(substr(l.text, length(p.name) + 1), '^ ?\\('))
    QUALIFY row_number() OVER (PARTITION BY l.municipality ORDER BY length(p.name) DESC) = 1),
{out} AS ({wide_long(f'{out}_owned', 'raw', 'name')})"""


MODEL_TABLE_FULL_NAMES_SQL = _with(sample_ctes() + f""",
pop_names AS (SELECT DISTINCT {_COMPARED} AS name FROM population_wide),
{_by_full_name('health_cost_wide', 'cost_cells')},
{_by_full_name('operating_results_wide', 'result_cells')},{accounting_ctes('result_cells', 'result_parsed')},
cost_sum AS (SELECT name, year, SUM({european_value('raw')}) AS total FROM cost_cells GROUP BY ALL),
change AS (SELECT name, year, abs(CASE WHEN lag(total) OVER w > 0 THEN total / lag(total) OVER w - 1 END) AS hcpi_change
           FROM cost_sum WINDOW w AS (PARTITION BY name ORDER BY year)),
result_sum AS (SELECT name, year, round_even(COALESCE(SUM(CASE WHEN value = 0 THEN 1.0 ELSE value END), 0.0), 2) AS total
               FROM result_parsed GROUP BY ALL),
surplus AS (SELECT name, year, lag(CAST(total > 0 AS INTEGER)) OVER (PARTITION BY name ORDER BY year) AS surplus_lag1
            FROM result_sum)""", f"""
SELECT {_COMPARED} AS mun_key, municipality AS mun_name, s.year, loyalty_adj, log_num_suppliers, surplus_lag1, hcpi_change
FROM analysis_sample s JOIN change c ON c.name = {_COMPARED} AND c.year = s.year
LEFT JOIN surplus r ON r.name = {_COMPARED} AND r.year = s.year WHERE hcpi_change IS NOT NULL""")

_ROLLUP_BASE = f"""base AS (SELECT name, {year_int('year')} AS year, municipality, function_area, county, amount FROM staffing)"""
REVENUE_ROLLUP_SQL = _with(staffing_ctes() + ",\n" + _ROLLUP_BASE, """
SELECT 'detail' AS grain, name, year, municipality, function_area, county, COALESCE(SUM(amount), 0.0) AS revenue, COUNT(*) AS n_lines
FROM base GROUP BY ALL
UNION ALL SELECT 'supplier_year', name, year, municipality, NULL, NULL, COALESCE(SUM(amount), 0.0), COUNT(*) FROM base GROUP BY ALL
UNION ALL SELECT 'municipality_year', NULL, year, municipality, NULL, NULL, COALESCE(SUM(amount), 0.0), COUNT(*) FROM base GROUP BY ALL
UNION ALL SELECT 'supplier', name, NULL, NULL, NULL, NULL, COALESCE(SUM(amount), 0.0), COUNT(*) FROM base GROUP BY ALL""")

REVENUE_AS_KNOWN_SQL = _with(staffing_ctes() + f""",
exports AS (SELECT DISTINCT CAST(year(extracted_at) AS INTEGER) AS known_year FROM staffing),
known AS (SELECT known_year, name, {year_int('year')} AS year, municipality, COALESCE(SUM(amount), 0.0) AS revenue
          FROM exports JOIN staffing ON year(extracted_at) <= known_year GROUP BY ALL),
totals AS (SELECT *, SUM(revenue) OVER (PARTITION BY known_year, year, municipality) AS total_revenue FROM known)""", """
SELECT *, CASE WHEN abs(total_revenue) > 1e-6 THEN round_even(revenue / total_revenue, 4) END AS market_share FROM totals""")

# Exact counts, which the sketches come close to.
SUPPLIERS_IN_RUNS_SQL = f"""WITH lines AS (
    SELECT {year_int('year')} AS year, org_number, unnest(['all', {upper_trim('county')}]) AS area
    FROM staffing_invoices WHERE main_area = 'Bemanning'),
years AS (SELECT DISTINCT year FROM lines WHERE year IS NOT NULL)
SELECT area, f.year AS first_year, l.year AS last_year, COUNT(DISTINCT org_number) AS num_suppliers
FROM lines JOIN years f ON f.year <= lines.year JOIN years l ON l.year >= lines.year WHERE area IS NOT NULL GROUP BY ALL
"""

_PIECES = "list_distinct([substr(' ' || {0} || ' ', i, 3) FOR i IN range(1, length({0}) + 1)])"
NAME_SUGGESTIONS_SQL = f"""WITH listed AS (SELECT DISTINCT municipality, {_PIECES.format(_COMPARED)} AS p FROM population_wide),
unmatched AS (
    SELECT source, key FROM ({UNMATCHED_NAMES_SQL})
    UNION SELECT 'invoices', {upper_trim('municipality')} FROM staffing_invoices
    UNION SELECT 'elections', {upper_trim('municipality_name')} FROM council_seats),
missing AS (SELECT source, key, {_PIECES.format(lower_squish('key'))} AS q FROM unmatched
    WHERE source NOT IN ('invoices', 'elections')
       OR key NOT IN (SELECT {upper_trim('municipality')} FROM population_wide WHERE municipality IS NOT NULL)),
pairs AS (SELECT source, key, municipality, len(list_intersect(p, q)) AS b, len(p) + len(q) AS n FROM missing, listed)
SELECT source, key, municipality, b / (n - b) AS similarity FROM pairs WHERE b / (n - b) >= 0.4
"""

TABLE_ROUNDTRIP_SQL = MARKET_SHARE_SQL

# Query name -> statement.
STATEMENTS = {
    "market_share": MARKET_SHARE_SQL,
    "supplier_ranking": SUPPLIER_RANKING_SQL,
    "watchlist_shares": WATCHLIST_SHARES_SQL,
    "market_share_report": MARKET_SHARE_REPORT_SQL,
    "supplier_retention": SUPPLIER_RETENTION_SQL,
    "merged_buyer_spend": MERGED_BUYER_SPEND_SQL,
    "staffing_lines": STAFFING_LINES_SQL,
    "clean_mixed_locale_amounts": CLEAN_MIXED_LOCALE_AMOUNTS_SQL,
    "invoice_ingest": INVOICE_INGEST_SQL,
    "invoice_revenue_audit": INVOICE_REVENUE_AUDIT_SQL,
    "revenue_by_grain": REVENUE_BY_GRAIN_SQL,
    "invoice_repeat_audit": INVOICE_REPEAT_AUDIT_SQL,
    "county_market_share": COUNTY_MARKET_SHARE_SQL,
    "staffing_spend_per_capita": STAFFING_SPEND_PER_CAPITA_SQL,
    "table_roundtrip": TABLE_ROUNDTRIP_SQL,
    "dedupe_keep_first": DEDUPE_KEEP_FIRST_SQL,
    "resolve_share": RESOLVE_SHARE_SQL,
    "resolved_shares": RESOLVED_SHARES_SQL,
    "count_distinct_suppliers": COUNT_DISTINCT_SUPPLIERS_SQL,
    "finite_max": FINITE_MAX_SQL,
    "align_previous_period": ALIGN_PREVIOUS_PERIOD_SQL,
    "share_turnover": SHARE_TURNOVER_SQL,
    "supplier_entries_exits": SUPPLIER_ENTRIES_EXITS_SQL,
    "supplier_switches": SUPPLIER_SWITCHES_SQL,
    "population_long": POPULATION_LONG_SQL,
    "panel_spine": PANEL_SPINE_SQL,
    "normalize_keys": NORMALIZE_KEYS_SQL,
    "population_growth": POPULATION_GROWTH_SQL,
    "split_coded_label": SPLIT_CODED_LABEL_SQL,
    "normalize_year_headers": NORMALIZE_YEAR_HEADERS_SQL,
    "clean_european_numbers": CLEAN_EUROPEAN_NUMBERS_SQL,
    "clean_accounting_numbers": CLEAN_ACCOUNTING_NUMBERS_SQL,
    "indicator_parse_audit": INDICATOR_PARSE_AUDIT_SQL,
    "cost_long": COST_LONG_SQL,
    "result_long": RESULT_LONG_SQL,
    "cost_by_name": COST_BY_NAME_SQL,
    "result_by_name": RESULT_BY_NAME_SQL,
    "cost_features": COST_FEATURES_SQL,
    "surplus_features": SURPLUS_FEATURES_SQL,
    "party_blocs": PARTY_BLOCS_SQL,
    "bloc_majority": BLOC_MAJORITY_SQL,
    "majority_transition": MAJORITY_TRANSITION_SQL,
    "loyalty_panel": LOYALTY_PANEL_SQL,
    "densified_panel": DENSIFIED_PANEL_SQL,
    "analysis_sample": ANALYSIS_SAMPLE_SQL,
    "sample_municipalities": SAMPLE_MUNICIPALITIES_SQL,
    "loyalty_from_invoices": LOYALTY_FROM_INVOICES_SQL,
    "model_table": MODEL_TABLE_SQL,
    "panel_index_check": PANEL_INDEX_CHECK_SQL,
    "panel_dimensions": PANEL_DIMENSIONS_SQL,
    "unmatched_names": UNMATCHED_NAMES_SQL,
    "fixed_effects_residuals": FIXED_EFFECTS_RESIDUALS_SQL,
    "model_table_full_names": MODEL_TABLE_FULL_NAMES_SQL,
    "revenue_rollup": REVENUE_ROLLUP_SQL,
    "revenue_as_known": REVENUE_AS_KNOWN_SQL,
    "name_suggestions": NAME_SUGGESTIONS_SQL,
}
