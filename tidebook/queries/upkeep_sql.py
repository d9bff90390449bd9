"""DuckDB SQL equivalents of the merge, compaction and versioning queries."""

from tidebook.queries.dataset_sql import (
    ANY_NEGATIVE_COMPONENT,
    ANY_NULL,
    AMOUNTS_AS_DOUBLE,
    ROW_EXCEEDS_TOLERANCE,
    STORE_CTE,
    TYPED_WIDE_CTE,
    render_per_column,
    select_first_per_key,
    unpivot_columns,
    select_with_trend,
)

MERGED_CTE = f"""{STORE_CTE}, incoming AS ({select_first_per_key("wide_incoming")}),
merged AS (
    SELECT *, 'stored' AS origin FROM store
    UNION ALL BY NAME SELECT *, 'incoming' AS origin
    FROM incoming ANTI JOIN store USING (portfolio_id, as_of_date))"""

DEDUPE_KEEP_FIRST = f"""SELECT line_id, portfolio_id, as_of_date, {AMOUNTS_AS_DOUBLE} FROM holdings_wide
QUALIFY line_id = min(line_id) OVER (PARTITION BY portfolio_id, as_of_date)"""

COMPACT_TABLE = f"""
SELECT *, row_number() OVER (PARTITION BY portfolio_id ORDER BY as_of_date NULLS LAST) AS position
FROM ({DEDUPE_KEEP_FIRST})"""

COMPACT_LONG = """WITH kept AS (
    SELECT line_id, portfolio_id, as_of_date, category, amount::DOUBLE AS amount FROM holdings_long
    QUALIFY line_id = min(line_id) OVER (PARTITION BY portfolio_id, as_of_date, category))
SELECT *, row_number() OVER (
    PARTITION BY portfolio_id ORDER BY as_of_date NULLS LAST, category NULLS LAST) AS position
FROM kept"""

MERGE_INCOMING = f"WITH {MERGED_CTE} SELECT portfolio_id, as_of_date, {AMOUNTS_AS_DOUBLE}, origin FROM merged"

UPSERT_REVISIONS = f"""WITH {STORE_CTE}, latest AS ({select_first_per_key("wide_incoming", order="line_id DESC")})
SELECT portfolio_id, as_of_date,
       {render_per_column("if(latest.line_id IS NULL, store.@, latest.@)::DOUBLE AS @")},
       CASE WHEN store.line_id IS NULL THEN 'inserted' WHEN latest.line_id IS NULL THEN 'unchanged'
            WHEN {render_per_column("store.@ IS DISTINCT FROM latest.@", glue=" OR ")} THEN 'updated'
            ELSE 'unchanged' END AS action
FROM store FULL JOIN latest USING (portfolio_id, as_of_date)"""

QUARANTINE_LOAD = f"""WITH {TYPED_WIDE_CTE},
judged AS (
    SELECT *, CASE WHEN as_of_date IS NULL THEN 'bad_date' WHEN {ANY_NULL} THEN 'not_numeric'
                   WHEN total < 0 THEN 'negative_total' END AS fault,
           {ANY_NEGATIVE_COMPONENT} OR {ROW_EXCEEDS_TOLERANCE} AS warns,
           row_number() OVER (PARTITION BY portfolio_id, as_of_date, fault ORDER BY line_id) AS nth
    FROM typed_wide)
SELECT line_id, portfolio_id, as_of_date, total::DOUBLE AS total,
       coalesce(fault, if(nth = 1, 'loaded', 'duplicate')) AS outcome,
       if(outcome = 'loaded', warns, NULL) AS has_warning
FROM judged"""

REVISION_AUDIT = f"""WITH weeks AS (
    SELECT portfolio_id, as_of_date, category, first(amount ORDER BY line_id) AS kept,
           last(amount ORDER BY line_id) AS latest, count(*) AS n_deliveries
    FROM ({unpivot_columns("holdings_wide")}) WHERE as_of_date IS NOT NULL GROUP BY ALL)
SELECT portfolio_id, as_of_date, category, kept::DOUBLE AS kept_amount,
       latest::DOUBLE AS latest_amount, (latest - kept)::DOUBLE AS revision, n_deliveries
FROM weeks WHERE kept IS DISTINCT FROM latest"""

REVISION_HISTORY = f"""WITH starts AS (
    SELECT * FROM holdings_wide WHERE as_of_date IS NOT NULL
    WINDOW w AS (PARTITION BY portfolio_id, as_of_date ORDER BY line_id)
    QUALIFY row_number() OVER w = 1 OR {render_per_column("@ IS DISTINCT FROM lag(@) OVER w", glue=" OR ")})
SELECT portfolio_id, as_of_date, (row_number() OVER v)::INT AS version_no, line_id, {AMOUNTS_AS_DOUBLE},
       loaded_at AS valid_from, lead(loaded_at) OVER v AS valid_to
FROM starts WINDOW v AS (PARTITION BY portfolio_id, as_of_date ORDER BY line_id)"""

FIGURES_AS_KNOWN = f"""WITH known AS (FROM holdings_wide WHERE year(loaded_at) < 2025)
SELECT line_id, portfolio_id, loaded_at, as_of_date, {AMOUNTS_AS_DOUBLE}
FROM ({select_first_per_key("known", order="line_id DESC")})"""


def _select_exact_trend(source: str) -> str:
    """Build a trend query that also returns the rolling mean scaled by 12 for exact comparison.

    Twelve times the mean of up to four changes is always a whole number of cents.
    """
    totals_sql = (
        f"(SELECT portfolio_id, as_of_date, coalesce(total, 0) AS total FROM {source})"
    )
    return f"""SELECT *, sum(weekly_change) OVER w * (12 // nullif(count(weekly_change) OVER w, 0))
        AS twelve_means FROM ({select_with_trend(totals_sql)})
    WINDOW w AS (PARTITION BY portfolio_id ORDER BY as_of_date ROWS 3 PRECEDING)"""


INCREMENTAL_TREND_REFRESH = f"""WITH {MERGED_CTE},
o AS ({_select_exact_trend("store")}), n AS ({_select_exact_trend("merged")})
SELECT portfolio_id, as_of_date, n.total::DOUBLE AS total, n.weekly_change::DOUBLE AS weekly_change,
       n.rolling_change, if(o.total IS NULL, 'inserted', 'updated') AS action
FROM n LEFT JOIN o USING (portfolio_id, as_of_date)
WHERE o.total IS NULL OR n.weekly_change IS DISTINCT FROM o.weekly_change
   OR n.twelve_means IS DISTINCT FROM o.twelve_means"""
