"""Building blocks of the DuckDB statements that restate each job in SQL.

The statements are independent formulations of the jobs (joins where the
Spark plans use the explode trick, ``row_number`` where they use
``min(struct)``) and serve as cross-checks in the test suite.  DuckDB's regex
engine has no Unicode white-space class, so the Unicode White_Space code
points are listed explicitly.
"""

from __future__ import annotations

# Unicode White_Space code points as a regex class (tab, LF, VT, FF, CR, space,
# NEL, NBSP, Ogham space, U+2000..U+200A, line and paragraph separators,
# narrow NBSP, medium math space, ideographic space).
WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
# Space-like thousands marks of invoice amounts: NBSP, U+2000..U+200B, U+202F, U+205F, U+3000.
EXOTIC_SPACES = r"[\x{A0}\x{2000}-\x{200B}\x{202F}\x{205F}\x{3000}]"
PLAIN_SIGNED = r"^[+-]?[0-9]+(\.[0-9]+)?$"
PLAIN_MINUS = r"^-?[0-9]+(\.[0-9]+)?$"
YEARS = tuple(range(2017, 2025))


def trim_u(e: str) -> str:
    return f"regexp_replace({e}, '^{WS}+|{WS}+$', '', 'g')"


def squish_u(e: str) -> str:
    return f"regexp_replace({trim_u(e)}, '{WS}+', ' ', 'g')"


def upper_trim(e: str) -> str:
    return trim_u(f"upper({e})")


def lower_squish(e: str) -> str:
    return squish_u(f"lower({e})")


def plain(e: str, pattern: str = PLAIN_SIGNED) -> str:
    return f"(CASE WHEN regexp_matches({e}, '{pattern}') THEN TRY_CAST({e} AS DOUBLE) END)"


def status(raw: str, value: str) -> str:
    return (f"(CASE WHEN {raw} IS NULL OR NOT regexp_matches({raw}, '[0-9]') THEN 'missing' "
            f"WHEN {value} IS NOT NULL THEN 'ok' ELSE 'rejected' END)")


def year_int(e: str) -> str:
    return f"(CASE WHEN regexp_matches({e}, '^[0-9]{{4}}$') THEN CAST({e} AS INTEGER) END)"


def amount_ctes(source: str, out: str) -> str:
    """CTEs ending in ``out``: the rows of ``source`` plus ``amount`` and ``amount_status``."""
    return f"""
{out}_1 AS (SELECT *, regexp_replace(trim(regexp_replace(regexp_replace({squish_u('revenue')},
        '{EXOTIC_SPACES}', ' ', 'g'), '[^0-9,. -]', '', 'g')), ' +', ' ', 'g') AS _t FROM {source}),
{out}_2 AS (SELECT *, CASE WHEN regexp_matches(_t, ',[0-9]{{1,2}}$') THEN replace(replace(_t, '.', ''), ',', '.')
                        WHEN regexp_matches(_t, '\\.[0-9]{{1,2}}$') THEN replace(_t, ',', '')
                        ELSE regexp_replace(_t, '[ ,.]', '', 'g') END AS _n FROM {out}_1),
{out}_3 AS (SELECT * EXCLUDE (_t, _n), {plain('_n', PLAIN_MINUS)} AS amount FROM {out}_2),
{out} AS (SELECT *, {status('revenue', 'amount')} AS amount_status FROM {out}_3)"""


def staffing_ctes(out: str = "staffing") -> str:
    return f"staffing_src AS (SELECT * FROM staffing_invoices WHERE main_area = 'Bemanning'),{amount_ctes('staffing_src', out)}"


def market_share_ctes() -> str:
    """CTE ``market_share`` over staffing invoice lines."""
    return f"""{staffing_ctes()},
ms_rev AS (SELECT name, {year_int('year')} AS year, municipality, COALESCE(SUM(amount), 0.0) AS revenue
           FROM staffing GROUP BY ALL),
ms_tot AS (SELECT *, SUM(revenue) OVER (PARTITION BY year, municipality) AS total_revenue FROM ms_rev),
market_share AS (SELECT name, year, municipality, revenue, total_revenue,
       CASE WHEN total_revenue <> 0 THEN round_even(revenue / total_revenue, 4) END AS market_share FROM ms_tot)"""


def wide_long(table: str, value: str, ids: str = "municipality") -> str:
    """Unpivot of the X2017..X2024 columns keeping nulls (parallel unnest)."""
    years = ", ".join(str(y) for y in YEARS)
    cols = ", ".join(f"X{y}" for y in YEARS)
    return f"SELECT {ids}, unnest([{years}]) AS year, unnest([{cols}]) AS {value} FROM {table}"


def population_ctes() -> str:
    """CTEs ``pop_long`` (municipality, year, inhabitants) and ``pop_keyed``."""
    return f"""pop_long AS (SELECT municipality, CAST(year AS INTEGER) AS year, CAST(inhabitants AS INTEGER) AS inhabitants
                FROM ({wide_long('population_wide', 'inhabitants')})),
pop_keyed AS (SELECT {upper_trim('municipality')} AS municipality_key, year, inhabitants FROM pop_long)"""


def european_value(raw: str) -> str:
    t = f"replace(replace(regexp_replace({raw}, '{WS}', '', 'g'), '.', ''), ',', '.')"
    return f"(CASE WHEN {raw} = '.' THEN NULL ELSE {plain(t)} END)"


def accounting_ctes(source: str, out: str) -> str:
    """CTEs ending in ``out``: rows of ``source`` (with ``raw``) plus ``value`` and ``status``."""
    return f"""
{out}_1 AS (SELECT *, replace(raw, chr(8722), '-') AS _t0 FROM {source}),
{out}_2 AS (SELECT *, (starts_with(_t0, '(') AND ends_with(_t0, ')')) AS _par,
        regexp_replace(replace(replace(regexp_replace(regexp_replace(_t0, '[()]', '', 'g'), '{WS}', '', 'g'),
        '.', ''), ',', '.'), '[^0-9.\\-]', '', 'g') AS _t FROM {out}_1),
{out}_3 AS (SELECT *, CASE WHEN _par AND NOT starts_with(_t, '-') THEN '-' || _t ELSE _t END AS _s FROM {out}_2),
{out}_4 AS (SELECT * EXCLUDE (_t0, _par, _t, _s), {plain('_s')} AS value FROM {out}_3),
{out} AS (SELECT *, {status('raw', 'value')} AS status FROM {out}_4)"""


def label_parts(label: str) -> tuple[str, str, str]:
    """(coded condition, code, name) of a label."""
    cleaned = trim_u(f"regexp_replace({label}, '(?s){WS}*\\(.*\\)', '')")
    coded = f"regexp_matches({cleaned}, '^[0-9]{{4}}')"
    code = f"(CASE WHEN {coded} THEN substr({cleaned}, 1, 4) END)"
    name = f"(CASE WHEN {coded} THEN {trim_u(f'regexp_replace({cleaned}, {chr(39)}^[0-9]{{4}}{WS}*{chr(39)}, {chr(39)}{chr(39)})')} END)"
    return coded, code, name


def cost_long_ctes() -> str:
    coded, code, name = label_parts("municipality")
    return f"""cost_wide_coded AS (SELECT municipality AS label, {code} AS code, {name} AS name, * EXCLUDE (municipality)
                    FROM health_cost_wide WHERE {coded}),
cost_long AS (SELECT label, code, name, CAST(year AS INTEGER) AS year, {european_value('raw')} AS cost,
                     {status('raw', european_value('raw'))} AS status
              FROM ({wide_long('cost_wide_coded', 'raw', 'label, code, name')}))"""


def result_long_ctes() -> str:
    coded, code, name = label_parts("municipality")
    return f"""result_wide_coded AS (SELECT municipality AS label, {code} AS code, {name} AS name, * EXCLUDE (municipality)
                      FROM operating_results_wide WHERE {coded}),
result_cells AS (SELECT label, code, name, CAST(year AS INTEGER) AS year, raw
                 FROM ({wide_long('result_wide_coded', 'raw', 'label, code, name')})),{accounting_ctes('result_cells', 'result_parsed')},
result_long AS (SELECT label, code, name, year, value, status,
                       CASE WHEN value = 0 THEN 1.0 ELSE value END AS value_adj FROM result_parsed)"""


def cost_features_ctes() -> str:
    return f"""{cost_long_ctes()},
cost_by_name AS (SELECT name, year, SUM(cost) AS total_cost FROM cost_long GROUP BY ALL),
cost_features AS (SELECT name AS mun_name, year, total_cost,
    lag(total_cost) OVER w AS total_cost_lag1,
    total_cost - lag(total_cost) OVER w AS hcpi_diff,
    CASE WHEN lag(total_cost) OVER w > 0 THEN total_cost / lag(total_cost) OVER w - 1 END AS hcpi_pct,
    CASE WHEN row_number() OVER w >= 3
         THEN stddev_samp(total_cost) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS hcpi_vol3,
    {lower_squish('name')} AS mun_key,
    abs(CASE WHEN lag(total_cost) OVER w > 0 THEN total_cost / lag(total_cost) OVER w - 1 END) AS hcpi_change
  FROM cost_by_name WINDOW w AS (PARTITION BY name ORDER BY year))"""


def surplus_features_ctes() -> str:
    return f"""{result_long_ctes()},
result_by_name AS (SELECT name, year, round_even(COALESCE(SUM(value_adj), 0.0), 2) AS total_value
                   FROM result_long GROUP BY ALL),
surplus_features AS (SELECT name AS mun_name, year, total_value,
    CAST(total_value > 0 AS INTEGER) AS surplus, CAST(total_value >= 0 AS INTEGER) AS surplus_ge0,
    lag(CAST(total_value > 0 AS INTEGER)) OVER (PARTITION BY name ORDER BY year) AS surplus_lag1,
    {lower_squish('name')} AS mun_key FROM result_by_name)"""


def share_lines_ctes() -> str:
    """``kept`` published lines (first in file order) and ``resolved`` shares."""
    ratio = ("CASE WHEN revenue IS NOT NULL AND total_revenue IS NOT NULL AND isfinite(revenue) "
             "AND isfinite(total_revenue) AND total_revenue > 0 THEN revenue / total_revenue END")
    raw = f"COALESCE({plain(trim_u('market_share'))}, {ratio}, {plain(trim_u('share_pct'))} / 100.0)"
    return f"""share_lines AS (SELECT *, {upper_trim('municipality')} AS municipality_key,
                       {raw} AS share_raw FROM supplier_shares),
kept AS (SELECT * FROM share_lines
         QUALIFY row_number() OVER (PARTITION BY year, municipality_key, name ORDER BY src_line) = 1),
resolved AS (SELECT municipality_key, year, name,
                    CASE WHEN share_raw IS NOT NULL THEN least(greatest(share_raw, 0.0), 1.0) END AS share,
                    total_revenue FROM kept)"""


def panel_ctes(lines: str) -> str:
    """Loyalty panel CTEs over ``lines`` (municipality_key, year, name, share, total_revenue), ending in ``panel``."""
    return f"""{population_ctes()},
cur AS (SELECT municipality_key, year, name, COALESCE(share, 0.0) AS s FROM {lines}),
prev AS (SELECT municipality_key, year + 1 AS year, name, COALESCE(share, 0.0) AS s FROM {lines}),
aligned AS (SELECT COALESCE(c.municipality_key, p.municipality_key) AS municipality_key,
                   COALESCE(c.year, p.year) AS year, COALESCE(c.name, p.name) AS name,
                   COALESCE(c.s, 0.0) AS share_t, COALESCE(p.s, 0.0) AS share_tm1
            FROM cur c FULL JOIN prev p ON c.municipality_key = p.municipality_key AND c.year = p.year
                 AND c.name IS NOT DISTINCT FROM p.name),
turnover AS (SELECT municipality_key, year, 0.5 * SUM(abs(share_t - share_tm1)) AS tvd FROM aligned GROUP BY ALL),
per_year AS (SELECT municipality_key, year, COUNT(*) AS num_suppliers,
                    MAX(CASE WHEN isfinite(total_revenue) THEN total_revenue END) AS total_revenue
             FROM {lines} GROUP BY ALL),
spine AS (SELECT DISTINCT municipality_key, year FROM pop_keyed),
dense AS (SELECT s.municipality_key, s.year, n.num_suppliers, n.total_revenue, p.inhabitants, t.tvd,
                 CASE WHEN t.tvd IS NOT NULL THEN least(greatest(1.0 - t.tvd, 0.0), 1.0) END AS loyalty
          FROM spine s LEFT JOIN per_year n USING (municipality_key, year)
          LEFT JOIN pop_keyed p USING (municipality_key, year) LEFT JOIN turnover t USING (municipality_key, year)),
filled AS (SELECT municipality_key AS municipality, year, CAST(COALESCE(num_suppliers, 0) AS INTEGER) AS num_suppliers,
                  COALESCE(total_revenue, 0.0) AS total_revenue, inhabitants, tvd, loyalty,
                  COALESCE(total_revenue, 0.0) > 0 AS active FROM dense),
panel AS (SELECT municipality, year, num_suppliers, total_revenue, inhabitants, tvd, loyalty, active,
        lag(active) OVER w AS active_lag,
        CASE WHEN active AND lag(active) OVER w THEN loyalty END AS loyalty_adj,
        CAST(num_suppliers - lag(num_suppliers) OVER w AS INTEGER) AS delta_num_suppliers,
        CASE WHEN inhabitants > 0 THEN total_revenue / inhabitants END AS revenue_per_capita,
        ln(1 + num_suppliers) AS log_num_suppliers
    FROM filled WINDOW w AS (PARTITION BY municipality ORDER BY year))"""


def sample_ctes(min_obs: int = 2) -> str:
    return f"""{share_lines_ctes()},
{panel_ctes('resolved')},
analysis_sample AS (SELECT * FROM panel
    WHERE loyalty_adj IS NOT NULL
      AND municipality IN (SELECT municipality FROM panel GROUP BY municipality
                           HAVING COUNT(loyalty_adj) >= {min_obs}))"""


def model_ctes() -> str:
    return f"""{sample_ctes()},
{cost_features_ctes()},
{surplus_features_ctes()},
model_table AS (SELECT s.mun_key, s.mun_name, s.year, s.loyalty_adj, s.log_num_suppliers, r.surplus_lag1, c.hcpi_change
    FROM (SELECT {lower_squish('municipality')} AS mun_key, municipality AS mun_name, year, loyalty_adj,
                 log_num_suppliers FROM analysis_sample) s
    LEFT JOIN surplus_features r ON r.mun_key = s.mun_key AND r.year = s.year
    LEFT JOIN cost_features c ON c.mun_key = s.mun_key AND c.year = s.year
    WHERE c.hcpi_change IS NOT NULL)"""
