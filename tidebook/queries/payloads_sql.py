"""DuckDB SQL equivalents of the payload queries."""

from tidebook.queries.dataset import AMOUNTS
from tidebook.queries.dataset_sql import (
    AMOUNTS_AS_DOUBLE,
    PAYLOADS_CTE,
    normalize_header_name,
    trim_header_name,
)


def _concat_sorted_distinct(list_expr: str) -> str:
    return f"coalesce(array_to_string(list_sort(list_distinct({list_expr})), '|'), '')"


SNAPSHOT_FETCH = f"""WITH {PAYLOADS_CTE},
requests AS (
    SELECT portfolio_id, requested_date, any_value(error) FILTER (call_no = 3) AS third_error
    FROM payloads GROUP BY portfolio_id, requested_date)
SELECT portfolio_id, requested_date, if(response_id IS NULL, 'skipped', 'ok') AS status,
       coalesce(call_no, 3)::INT AS attempts,
       if(response_id IS NULL, coalesce(third_error, 'no_answer'), NULL) AS error,
       [0, 1.5, 3.75][attempts]::DOUBLE AS wait_seconds, response_id, len(records) AS n_rows
FROM requests LEFT JOIN answers USING (portfolio_id, requested_date)"""

SNAPSHOT_PARSE = f"""WITH {PAYLOADS_CTE},
data_rows AS (
    SELECT response_id, header, unnest(records) AS fields, generate_subscripts(records, 1) AS row_no
    FROM payloads WHERE error IS NULL)
SELECT response_id, row_no::INT AS row_no, column_no::INT AS column_no,
       header[column_no] AS column_name, nullif(fields[column_no], '') AS cell, NULL AS error
FROM (SELECT *, generate_subscripts(header, 1) AS column_no FROM data_rows)
UNION ALL SELECT response_id, 0, 0, NULL, NULL, error
FROM payloads WHERE http_status < 400 AND error IS NOT NULL"""

NORMALIZE_COLUMNS = f"""WITH {PAYLOADS_CTE},
headers AS (
    SELECT response_id, raw_name, {normalize_header_name("raw_name")} AS normalized_name,
           count(*) OVER (PARTITION BY response_id, normalized_name) AS n_alike
    FROM (SELECT response_id, unnest(header) AS raw_name FROM payloads WHERE error IS NULL))
SELECT raw_name, {trim_header_name("raw_name")} AS trimmed_name, normalized_name,
       count(DISTINCT response_id) AS n_responses,
       count(DISTINCT response_id) FILTER (n_alike > 1) AS n_collisions
FROM headers GROUP BY raw_name, normalized_name"""

TRIM_COLUMNS = f"""WITH {PAYLOADS_CTE}
SELECT array_to_string([{trim_header_name("name")} FOR name IN header], '|') AS column_names,
       count(*) AS n_responses, min(response_id) AS first_response_id
FROM payloads WHERE error IS NULL GROUP BY column_names"""

STAMP_DATE = f"""WITH {PAYLOADS_CTE}
SELECT response_id, row_no, portfolio_id, requested_date AS as_of_date, {AMOUNTS_AS_DOUBLE}
FROM payload_rows WHERE conforms"""

STAMP_DATE_IF_MISSING = f"""WITH {PAYLOADS_CTE}
SELECT response_id, row_no, portfolio_id, as_of_date, {AMOUNTS_AS_DOUBLE} FROM payload_rows WHERE conforms"""

STAMP_DATE_AUDIT = f"""WITH {PAYLOADS_CTE}
SELECT response_id, row_no, portfolio_id, requested_date, stated_date,
       CASE WHEN stated_date < requested_date THEN 'earlier'
            WHEN stated_date > requested_date THEN 'later' ELSE 'invalid' END AS finding
FROM payload_rows WHERE has_date AND stated_date IS DISTINCT FROM requested_date"""

CHECK_SCHEMA_DRIFT = f"""WITH {PAYLOADS_CTE}
SELECT response_id, portfolio_id, requested_date,
       {_concat_sorted_distinct(f"[n FOR n IN {list(AMOUNTS)} IF NOT list_contains(names, n)]")} AS missing_columns,
       {_concat_sorted_distinct(f"[n FOR n IN names IF n NOT IN {(*AMOUNTS, 'as_of_date')}]")} AS extra_columns,
       {_concat_sorted_distinct("[n FOR n IN names IF len([m FOR m IN names IF m = n]) > 1]")} AS repeated_columns
FROM payloads WHERE error IS NULL AND NOT conforms"""
