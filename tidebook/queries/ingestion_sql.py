"""DuckDB SQL equivalents of the ingestion queries."""

from tidebook.queries.dataset import AMOUNTS, COMPONENTS
from tidebook.queries.dataset_sql import (
    ANY_NEGATIVE_COMPONENT,
    ANY_NULL,
    AMOUNTS_AS_DOUBLE,
    PAYLOADS_CTE,
    ROW_EXCEEDS_TOLERANCE,
    STORE_CTE,
    TREND_COLUMNS,
    select_with_baseline,
    explode_date_range,
    render_per_column,
    select_first_per_key,
    unpivot_columns,
    number,
    select_with_trend,
)

_AMOUNT_COLUMNS = render_per_column("@")

_REQUESTS_CTE = f"""requests AS (
    SELECT * FROM (
        SELECT portfolio_id,
               {explode_date_range("DATE '2025-01-01'", "DATE '2025-12-31'")} AS requested_date
        FROM portfolios)
    WHERE isodow(requested_date) = 3)"""


def _build_fetched_year_cte(responses_table: str) -> str:
    return f"""fetched AS (
    SELECT portfolio_id, requested_date AS as_of_date, {_AMOUNT_COLUMNS}
    FROM payload_rows SEMI JOIN {responses_table} USING (response_id)
    SEMI JOIN requests USING (portfolio_id, requested_date)
    WHERE conforms AND row_no = 1)"""


_MERGED_CTE = f"""merged AS (
    SELECT portfolio_id, as_of_date, {_AMOUNT_COLUMNS}, 'stored' AS origin FROM store
    UNION ALL SELECT portfolio_id, as_of_date, {_AMOUNT_COLUMNS}, 'fetched'
    FROM fetched ANTI JOIN store USING (portfolio_id, as_of_date))"""

_UPDATED_CTE = f"""{STORE_CTE}, {PAYLOADS_CTE},
candidates AS (
    SELECT * FROM payload_rows SEMI JOIN answers USING (response_id)
    JOIN (SELECT portfolio_id, max(as_of_date) AS last_date FROM store GROUP BY portfolio_id)
        USING (portfolio_id)
    WHERE conforms AND isodow(requested_date) = 3
      AND requested_date > last_date AND requested_date <= DATE '2025-12-31'),
fetched AS ({select_first_per_key("candidates", order="requested_date, row_no")}), {_MERGED_CTE}"""

BACKFILL = f"""WITH {PAYLOADS_CTE}, {_REQUESTS_CTE}, {_build_fetched_year_cte("answers")}
SELECT portfolio_id, as_of_date, {AMOUNTS_AS_DOUBLE} FROM fetched"""

INGEST_OUTCOMES = f"""WITH {PAYLOADS_CTE}, {_REQUESTS_CTE}
SELECT portfolio_id, requested_date,
       if(answers.response_id IS NULL, coalesce(third.error, 'no_answer'), 'schema_drift') AS reason
FROM requests LEFT JOIN answers USING (portfolio_id, requested_date)
LEFT JOIN (FROM payloads WHERE call_no = 3) AS third USING (portfolio_id, requested_date)
WHERE answers.conforms IS NOT TRUE"""

BACKFILL_RESUME = f"""WITH {STORE_CTE}, {PAYLOADS_CTE}, {_REQUESTS_CTE}, {_build_fetched_year_cte("answers")}, {_MERGED_CTE}
SELECT portfolio_id, as_of_date, {AMOUNTS_AS_DOUBLE}, origin FROM merged"""

INCREMENTAL_UPDATE = f"""WITH {_UPDATED_CTE}
SELECT portfolio_id, as_of_date, {AMOUNTS_AS_DOUBLE}, origin FROM merged"""

REFRESH_OUTPUTS = f"""WITH {_UPDATED_CTE}
SELECT portfolio_id, as_of_date, category, amount::DOUBLE AS amount FROM ({unpivot_columns("merged")})"""

WEEKLY_RUN = f"""WITH {_UPDATED_CTE},
checked AS (
    SELECT portfolio_id, count(*) AS n_rows, count(*) FILTER (origin = 'fetched') AS n_added,
           max(as_of_date) AS last_date,
           CASE WHEN bool_or({ANY_NULL} OR total < 0) THEN 'fail'
                WHEN bool_or({ANY_NEGATIVE_COMPONENT} OR {ROW_EXCEEDS_TOLERANCE}) THEN 'warn'
                ELSE 'ok' END AS verdict
    FROM merged GROUP BY portfolio_id),
totals AS (SELECT portfolio_id, as_of_date, coalesce(total, 0) AS total FROM merged),
trend AS ({select_with_trend("totals")})
SELECT checked.*, {TREND_COLUMNS}, cumulative_change::DOUBLE AS cumulative_change
FROM checked JOIN ({select_with_baseline("trend")}) USING (portfolio_id) WHERE as_of_date = last_date"""

REBUILD_HISTORY = f"""WITH {STORE_CTE}, {PAYLOADS_CTE}, {_REQUESTS_CTE},
latest AS (
    SELECT max(response_id) AS response_id FROM payloads WHERE error IS NULL
    GROUP BY portfolio_id, requested_date),
{_build_fetched_year_cte("latest")}
SELECT portfolio_id, as_of_date,
       CASE WHEN o.portfolio_id IS NULL THEN 'added' WHEN n.portfolio_id IS NULL THEN 'removed'
            WHEN {render_per_column("o.@ IS DISTINCT FROM n.@", glue=" OR ")} THEN 'revised'
            ELSE 'unchanged' END AS change,
       o.total::DOUBLE AS old_total, n.total::DOUBLE AS new_total
FROM (FROM store WHERE year(as_of_date) = 2025) AS o
FULL JOIN fetched AS n USING (portfolio_id, as_of_date)"""

GAP_REFETCH = f"""WITH {STORE_CTE}, {PAYLOADS_CTE},
days AS (
    SELECT portfolio_id, {explode_date_range("min(as_of_date)", "max(as_of_date)")} AS requested_date
    FROM store GROUP BY portfolio_id),
holes AS (
    FROM days WHERE isodow(requested_date) = 3
    EXCEPT SELECT portfolio_id, date_trunc('week', as_of_date)::DATE + 2 FROM store),
calls AS (SELECT *, ((call_no + 2) // 3)::INT AS round_no FROM payloads),
first_usable AS (
    SELECT min(response_id) AS response_id, round_no FROM calls WHERE error IS NULL
    GROUP BY portfolio_id, requested_date, round_no),
fills AS (
    SELECT * FROM payload_rows JOIN first_usable USING (response_id) WHERE conforms AND row_no = 1
    QUALIFY row_number() OVER (PARTITION BY portfolio_id, requested_date ORDER BY round_no) = 1),
available AS (SELECT portfolio_id, requested_date, max(round_no) AS most FROM calls GROUP BY ALL)
SELECT portfolio_id, requested_date AS as_of_date,
       if(response_id IS NULL, 'open', 'filled') AS status, coalesce(round_no, most, 0) AS n_rounds,
       response_id, total::DOUBLE AS total
FROM holes LEFT JOIN fills USING (portfolio_id, requested_date)
LEFT JOIN available USING (portfolio_id, requested_date)"""

_MIGRATED_AMOUNTS = (*COMPONENTS, "floaters", "total")
MIGRATE_SCHEMA = f"""WITH {STORE_CTE}, {PAYLOADS_CTE},
renamed AS (
    SELECT *, [CASE n WHEN 'notes_&_bonds' THEN 'notes_bonds' WHEN 'm.b.s.' THEN 'mbs'
                      WHEN 'other__assets' THEN 'other_assets' WHEN 'total_(usd)' THEN 'total'
                      ELSE n END FOR n IN names] AS known
    FROM payloads WHERE error IS NULL AND NOT conforms),
candidates AS (
    SELECT portfolio_id, requested_date AS as_of_date, response_id,
           {render_per_column(number("records[1][list_position(known, '@')]") + " AS @", _MIGRATED_AMOUNTS)}
    FROM renamed WHERE len(known) = len(list_distinct(known)) AND {sorted(AMOUNTS)}
        = list_sort([n FOR n IN known IF n NOT IN ('as_of_date', 'floaters')]))
SELECT portfolio_id, as_of_date, {render_per_column("@::DOUBLE AS @", _MIGRATED_AMOUNTS)}, response_id
FROM (FROM store UNION ALL BY NAME FROM candidates)
QUALIFY row_number() OVER (
    PARTITION BY portfolio_id, as_of_date ORDER BY response_id NULLS FIRST) = 1"""
