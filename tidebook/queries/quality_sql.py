"""DuckDB SQL equivalents of the data quality queries."""

from tidebook.queries.dataset import COMPONENTS
from tidebook.queries.dataset_sql import (
    ANY_NEGATIVE_COMPONENT,
    ANY_NULL,
    COMPONENT_SUM_EXPR,
    ENTRIES_CTE,
    MERGED_ENTRIES_CTE,
    ROW_EXCEEDS_TOLERANCE,
    STORE_CTE,
    TYPED_LONG_CTE,
    TYPED_WIDE_CTE,
    parse_csv_column,
    try_cast_date,
    render_per_column,
    select_first_per_key,
    is_off,
    unpivot_columns,
    number,
)

_RECONCILIATION_COLUMNS = f"""line_id, portfolio_id, as_of_date, total::DOUBLE AS total,
    {COMPONENT_SUM_EXPR}::DOUBLE AS component_sum, ({COMPONENT_SUM_EXPR} - total)::DOUBLE AS difference"""

_FINDINGS_QUERY = """SELECT portfolio_id, rule_order, rule, severity, subject, count(*) AS n_rows,
       if(rule = 'reconcile', max(value), min(value))::DOUBLE AS worst
FROM flagged GROUP BY portfolio_id, rule_order, rule, severity, subject
QUALIFY rule_order <= min(if(severity = 'fail', rule_order, 9)) OVER (PARTITION BY portfolio_id)"""

VALIDATE_WIDE = f"""WITH {TYPED_WIDE_CTE}, cells AS ({unpivot_columns("typed_wide")}),
flagged (portfolio_id, rule_order, rule, severity, subject, value) AS (
    SELECT portfolio_id, 1, 'dates', 'fail', '', NULL FROM typed_wide WHERE as_of_date IS NULL
    UNION ALL SELECT portfolio_id, 2, 'numeric', 'fail', category, NULL
    FROM cells WHERE amount IS NULL
    UNION ALL SELECT portfolio_id, 3, 'negative_total', 'fail', '', total
    FROM typed_wide WHERE total < 0
    UNION ALL SELECT portfolio_id, 4, 'negative_component', 'warn', category, amount
    FROM cells WHERE amount < 0 AND category != 'total'
    UNION ALL SELECT portfolio_id, 5, 'reconcile', 'warn', '', abs({COMPONENT_SUM_EXPR} - total)
    FROM typed_wide WHERE {ROW_EXCEEDS_TOLERANCE}
    UNION ALL SELECT portfolio_id, 6, 'profile', 'ok', '', NULL FROM typed_wide)
{_FINDINGS_QUERY}"""

VALIDATE_LONG = f"""WITH {TYPED_LONG_CTE},
flagged (portfolio_id, rule_order, rule, severity, subject, value) AS (
    SELECT portfolio_id, 1, 'dates', 'fail', '', NULL FROM typed_long WHERE as_of_date IS NULL
    UNION ALL SELECT portfolio_id, 2, 'numeric', 'fail', '', NULL
    FROM typed_long WHERE amount IS NULL
    UNION ALL SELECT portfolio_id, 3, 'negative_total', 'fail', '', amount
    FROM typed_long WHERE amount < 0 AND is_total
    UNION ALL SELECT portfolio_id, 4, 'negative_component', 'warn', category, amount
    FROM typed_long WHERE amount < 0 AND NOT is_total AND category IS NOT NULL
    UNION ALL SELECT portfolio_id, 5, 'profile', 'ok', '', NULL FROM typed_long),
findings AS ({_FINDINGS_QUERY}),
counted AS (SELECT portfolio_id, count(DISTINCT category) AS n FROM typed_long GROUP BY ALL)
SELECT findings.*, if(rule = 'profile', n, NULL) AS n_categories
FROM findings JOIN counted USING (portfolio_id)"""

VALIDATE_ALL = f"""WITH {TYPED_WIDE_CTE}, {TYPED_LONG_CTE},
w AS (
    SELECT portfolio_id, CASE
        WHEN bool_or(as_of_date IS NULL) THEN 'dates' WHEN bool_or({ANY_NULL}) THEN 'numeric'
        WHEN bool_or(total < 0) THEN 'negative_total'
        WHEN bool_or({ANY_NEGATIVE_COMPONENT} OR {ROW_EXCEEDS_TOLERANCE}) THEN 'warn' ELSE 'ok' END AS status
    FROM typed_wide GROUP BY portfolio_id),
l AS (
    SELECT portfolio_id, CASE
        WHEN bool_or(as_of_date IS NULL) THEN 'dates' WHEN bool_or(amount IS NULL) THEN 'numeric'
        WHEN bool_or(amount < 0 AND is_total) THEN 'negative_total'
        WHEN bool_or(amount < 0 AND category IS NOT NULL) THEN 'warn' ELSE 'ok' END AS status
    FROM typed_long GROUP BY portfolio_id)
SELECT portfolio_id, coalesce(w.status, 'missing') AS wide_status,
       if(w.status IN ('warn', 'ok'), coalesce(l.status, 'missing'), 'skipped') AS long_status,
       long_status IN ('warn', 'ok') AS passed
FROM w FULL JOIN l USING (portfolio_id)"""

CHECK_REQUIRED_COLUMNS = f"""WITH parsed AS ({parse_csv_column("csv_files", "content")}),
readable AS (
    SELECT *, [name FOR name IN if(layout = 'long', ['as_of_date', 'category', 'amount'],
                                   ['as_of_date', 'total'])
               IF NOT list_contains(header, name)] AS missing,
           [name FOR name IN header
            IF layout != 'long' AND name != 'as_of_date' AND lower(name) != 'total'] AS parts
    FROM parsed WHERE defect IS NULL)
SELECT file_id, if(len(missing) > 0, 'missing_columns', 'ok') AS status, len(records) AS n_rows,
       array_to_string(header, '|') AS column_names,
       coalesce(array_to_string(missing, '|'), '') AS missing_columns,
       coalesce(array_to_string(parts, '|'), '') AS components
FROM readable
UNION ALL SELECT file_id, defect, NULL, NULL, NULL, NULL FROM parsed WHERE defect IS NOT NULL"""

CHECK_DATES = f"""WITH {TYPED_WIDE_CTE}
SELECT portfolio_id, count(*) AS n_rows, count(*) - count(as_of_date) AS n_invalid,
       count(as_of_date) - count(DISTINCT as_of_date) AS n_repeated,
       count(*) FILTER (as_of_date < earlier) AS n_out_of_order, n_invalid = 0 AS passed
FROM (SELECT *, lag(as_of_date) OVER (
          PARTITION BY portfolio_id, as_of_date IS NULL ORDER BY line_id) AS earlier
      FROM typed_wide)
GROUP BY portfolio_id"""

CHECK_NUMERIC_CELLS = rf"""WITH cells AS (
    SELECT 'wide' AS layout, line_id, category AS column_name, portfolio_id, amount AS cell
    FROM ({unpivot_columns("wide_text")})
    UNION ALL SELECT 'long', line_id, 'amount', portfolio_id, amount FROM long_text)
SELECT *, if(regexp_matches(cell, '\S'), 'not_numeric', 'blank') AS reason,
       count(*) OVER (PARTITION BY layout, portfolio_id, column_name) AS n_in_column
FROM cells WHERE {number("cell")} IS NULL"""

CHECK_NUMERIC_WIDE = f"""WITH {TYPED_WIDE_CTE}
SELECT portfolio_id, category AS column_name, count(*) AS n_rows
FROM ({unpivot_columns("typed_wide")}) WHERE amount IS NULL GROUP BY ALL"""

CHECK_NUMERIC_LONG = f"""WITH {TYPED_LONG_CTE}
SELECT portfolio_id, count(*) AS n_rows FROM typed_long WHERE amount IS NULL GROUP BY ALL"""

NEGATIVE_TOTALS = f"""WITH {TYPED_WIDE_CTE}, {TYPED_LONG_CTE}
SELECT 'wide' AS layout, line_id, portfolio_id, as_of_date, total::DOUBLE AS total
FROM typed_wide WHERE total < 0
UNION ALL SELECT 'long', line_id, portfolio_id, as_of_date, amount
FROM typed_long WHERE is_total AND amount < 0"""

CHECK_TOTAL_WIDE = """
SELECT line_id, portfolio_id, as_of_date, total::DOUBLE AS total
FROM holdings_wide WHERE total < 0"""

CHECK_TOTAL_LONG = """
SELECT line_id, portfolio_id, as_of_date, amount::DOUBLE AS total
FROM holdings_long WHERE lower(category) = 'total' AND amount < 0"""

NEGATIVE_COMPONENTS_WIDE = f"""WITH {TYPED_WIDE_CTE}
SELECT portfolio_id, category, count(*) AS n_rows, min(amount)::DOUBLE AS min_amount
FROM ({unpivot_columns("typed_wide", COMPONENTS)}) WHERE amount < 0 GROUP BY ALL"""

NEGATIVE_COMPONENTS_LONG = f"""WITH {TYPED_LONG_CTE}
SELECT portfolio_id, category, count(*) AS n_rows, min(amount)::DOUBLE AS min_amount
FROM typed_long WHERE amount < 0 AND lower(category) != 'total' GROUP BY ALL"""

RANK_NEGATIVE_CATEGORIES = """
SELECT portfolio_id, category, count(*) AS n_rows, min(amount)::DOUBLE AS min_amount,
       rank() OVER (PARTITION BY portfolio_id ORDER BY n_rows DESC) AS rank
FROM holdings_long WHERE amount < 0 AND lower(category) != 'total'
GROUP BY portfolio_id, category"""

COMPONENT_SUM = f"SELECT {_RECONCILIATION_COLUMNS} FROM wide_incoming"

RECONCILE_ROWS = f"SELECT {_RECONCILIATION_COLUMNS}, {ROW_EXCEEDS_TOLERANCE} AS is_off FROM holdings_wide"

RECONCILE_SUMMARY = f"""WITH {TYPED_WIDE_CTE}
SELECT portfolio_id, count(*) AS n_rows,
       max(abs({COMPONENT_SUM_EXPR} - total))::DOUBLE AS worst_difference
FROM typed_wide WHERE NOT {ANY_NULL} AND {ROW_EXCEEDS_TOLERANCE} GROUP BY portfolio_id"""

RECONCILE_LONG = f"""WITH {MERGED_ENTRIES_CTE},
snapshots AS (
    SELECT portfolio_id, as_of_date, count(*) FILTER (category != 'total') AS n_components,
           coalesce(sum(amount) FILTER (category != 'total'), 0) AS parts,
           max(amount) FILTER (category = 'total') AS reported
    FROM entries GROUP BY portfolio_id, as_of_date)
SELECT portfolio_id, as_of_date, n_components, parts::DOUBLE AS component_sum,
       reported::DOUBLE AS total, (parts - reported)::DOUBLE AS difference,
       CASE WHEN reported IS NULL THEN 'no_total'
            WHEN {is_off("parts - reported", "reported")} THEN 'off' ELSE 'ok' END AS status
FROM snapshots"""

WIDE_LONG_CONSISTENCY = f"""WITH {STORE_CTE},
totals AS ({select_first_per_key("(FROM holdings_long WHERE lower(category) = 'total')")}),
bounds AS (
    SELECT portfolio_id, min(as_of_date) AS opens, max(as_of_date) AS closes FROM store GROUP BY ALL
    UNION ALL SELECT portfolio_id, min(as_of_date), max(as_of_date) FROM totals GROUP BY ALL),
spans AS (
    SELECT portfolio_id, max(opens) AS opens, min(closes) AS closes
    FROM bounds GROUP BY portfolio_id HAVING count(*) = 2),
compared AS (
    SELECT portfolio_id, as_of_date,
           CASE WHEN totals.line_id IS NULL THEN 'wide_only'
                WHEN store.line_id IS NULL THEN 'long_only'
                WHEN total IS DISTINCT FROM amount THEN 'differs' END AS finding,
           total::DOUBLE AS wide_total, amount::DOUBLE AS long_total
    FROM store FULL JOIN totals USING (portfolio_id, as_of_date))
SELECT compared.* FROM compared JOIN spans USING (portfolio_id)
WHERE finding IS NOT NULL AND as_of_date BETWEEN opens AND closes"""

DELIVERY_LAG = f"""WITH {STORE_CTE}
SELECT portfolio_id, year(as_of_date)::INT AS as_of_year, count(*) AS n_weeks,
       count(*) FILTER (waited > 7) AS n_overdue, median(waited) AS median_days,
       max(waited)::INT AS max_days
FROM (SELECT *, loaded_at::DATE - as_of_date AS waited FROM store) GROUP BY ALL"""

FROZEN_STRETCHES = f"""WITH {STORE_CTE},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY portfolio_id ORDER BY as_of_date)
        - row_number() OVER (PARTITION BY portfolio_id, {render_per_column("@")} ORDER BY as_of_date) AS stretch
    FROM store)
SELECT portfolio_id, min(as_of_date) AS start_date, max(as_of_date) AS end_date,
       count(*) AS n_rows, total::DOUBLE AS total
FROM numbered GROUP BY portfolio_id, stretch, {render_per_column("@")} HAVING count(*) >= 4"""

WIDE_PROFILE = f"""
SELECT portfolio_id, count(*) AS n_rows, 'as_of_date|{render_per_column("@", glue="|")}' AS column_names
FROM wide_text GROUP BY portfolio_id"""

LONG_PROFILE = """
SELECT portfolio_id, count(*) AS n_rows, count(DISTINCT category) AS n_categories
FROM holdings_long GROUP BY portfolio_id"""

FAILURE_REPORT = f"""WITH amounts AS (
    SELECT portfolio_id, 'wide' AS layout, category AS column_name, amount AS cell, as_of_date,
           category = 'total' AS is_total FROM ({unpivot_columns("wide_text")})
    UNION ALL SELECT portfolio_id, 'long', 'amount', amount, as_of_date, lower(category) = 'total'
    FROM long_text),
dates AS (
    SELECT portfolio_id, 'wide' AS layout, as_of_date FROM wide_text
    UNION ALL SELECT portfolio_id, 'long', as_of_date FROM long_text),
broken (portfolio_id, layout, step, rule, column_name, cell, as_of_date, total) AS (
    SELECT portfolio_id, if(min(layout) = 'wide', 'long', 'wide'), 0, 'missing',
           NULL, NULL, NULL, NULL
    FROM dates GROUP BY portfolio_id HAVING min(layout) = max(layout)
    UNION ALL SELECT portfolio_id, layout, 1, 'dates', 'as_of_date', as_of_date, NULL, NULL
    FROM dates WHERE {try_cast_date("as_of_date")} IS NULL
    UNION ALL SELECT portfolio_id, layout, 2, 'numeric', column_name, cell,
           {try_cast_date("as_of_date")}, NULL
    FROM amounts WHERE {number("cell")} IS NULL
    UNION ALL SELECT portfolio_id, layout, 3, 'negative_total', column_name, cell,
           {try_cast_date("as_of_date")}, {number("cell")}::DOUBLE
    FROM amounts WHERE is_total AND {number("cell")} < 0)
SELECT portfolio_id, layout, rule, column_name, nullif(cell, '') AS cell, as_of_date, total
FROM broken QUALIFY rank() OVER (PARTITION BY portfolio_id ORDER BY layout DESC, step) = 1"""

_CATEGORY_TO_COMPONENT_CASES = render_per_column(
    "WHEN starts_with(category || '_', '@_') THEN '@'", COMPONENTS, " "
)
DETAIL_ROLLUP = f"""WITH {STORE_CTE}, {ENTRIES_CTE},
details AS (
    SELECT portfolio_id, as_of_date, CASE {_CATEGORY_TO_COMPONENT_CASES} ELSE 'unmapped' END AS component,
           count(*) AS n_categories, coalesce(sum(amount), 0) AS detailed
    FROM entries WHERE lower(category) != 'total' GROUP BY ALL),
summary AS (
    SELECT *, category AS component, amount AS reported FROM ({unpivot_columns("store", COMPONENTS)}))
SELECT portfolio_id, as_of_date, component, n_categories, detailed::DOUBLE AS amount,
       reported::DOUBLE AS summary_amount, {is_off("detailed - reported", "reported")} AS is_off
FROM details LEFT JOIN summary USING (portfolio_id, as_of_date, component)"""
