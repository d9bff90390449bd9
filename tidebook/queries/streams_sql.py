"""DuckDB SQL equivalents of the streaming jobs' final output tables."""

from tidebook.queries.dataset_sql import (
    ANY_NEGATIVE_COMPONENT,
    ANY_NULL,
    AMOUNTS_AS_DOUBLE,
    PAYLOADS_CTE,
    ROW_EXCEEDS_TOLERANCE,
    COMPONENT_SUM_EXPR,
    TYPED_WIDE_CTE,
    select_first_per_key,
    unpivot_columns,
)
from tidebook.queries.trends_sql import WEEKLY_TREND
from tidebook.queries.upkeep_sql import MERGED_CTE

STREAM_INGEST = f"""WITH {PAYLOADS_CTE}
SELECT portfolio_id, as_of_date, {AMOUNTS_AS_DOUBLE}, response_id
FROM ({select_first_per_key("(FROM payload_rows WHERE conforms)", order="response_id, row_no")})"""

STREAM_REFRESH_LONG = f"""WITH {MERGED_CTE}
SELECT portfolio_id, as_of_date, category, amount::DOUBLE AS amount, origin
FROM ({unpivot_columns("merged")})"""

STREAM_WEEKLY_TREND = WEEKLY_TREND

STREAM_LATEST_SNAPSHOT = """WITH lines AS (
    SELECT *, as_of_date < max(as_of_date) OVER (
        PARTITION BY portfolio_id, category ORDER BY line_id) AS is_late
    FROM holdings_long WHERE as_of_date IS NOT NULL AND category IS NOT NULL)
SELECT portfolio_id, category, max(as_of_date) AS as_of_date,
       first(amount ORDER BY lines.as_of_date DESC, line_id)::DOUBLE AS amount,
       count(*) AS n_rows, count(*) FILTER (is_late) AS n_late
FROM lines GROUP BY portfolio_id, category"""

STREAM_VALIDATION = f"""WITH {TYPED_WIDE_CTE}
SELECT portfolio_id, count(*) AS n_rows, count(*) FILTER (as_of_date IS NULL) AS n_bad_date,
       count(*) FILTER ({ANY_NULL}) AS n_not_numeric,
       count(*) FILTER (total < 0) AS n_negative_total,
       count(*) FILTER ({ANY_NEGATIVE_COMPONENT}) AS n_negative_component,
       count(gap) AS n_off, max(gap)::DOUBLE AS worst_difference
FROM (SELECT *, if(NOT {ANY_NULL} AND {ROW_EXCEEDS_TOLERANCE}, abs({COMPONENT_SUM_EXPR} - total), NULL) AS gap
      FROM typed_wide)
GROUP BY portfolio_id"""

STREAM_FETCH_HEALTH = f"""WITH {PAYLOADS_CTE}
SELECT received_at::DATE AS received_date, count(*) AS n_responses,
       count(*) FILTER (http_status IS NULL) AS n_no_answer,
       count(*) FILTER (http_status >= 400) AS n_http_error,
       count(*) FILTER (http_status < 400 AND error IS NOT NULL) AS n_unusable,
       count(*) FILTER (error IS NULL AND NOT conforms) AS n_drifted,
       count(*) FILTER (conforms) AS n_good
FROM payloads GROUP BY received_date"""
