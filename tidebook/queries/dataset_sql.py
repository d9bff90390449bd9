"""Shared SQL expression builders and CTEs for the DuckDB queries."""

from collections.abc import Sequence

from tidebook.queries.dataset import AMOUNTS, COMPONENTS

MEAN_CHANGE = (
    "(sum(weekly_change) OVER rolling)::DOUBLE / count(weekly_change) OVER rolling"
)


def render_per_column(
    template: str, columns: Sequence[str] = AMOUNTS, glue: str = ", "
) -> str:
    """Substitute each column name for ``@`` in the template and join the results with ``glue``."""
    return glue.join(template.replace("@", name) for name in columns)


def number(expr: str) -> str:
    """Return SQL that casts a string to a decimal, or null if it is invalid."""
    pattern = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$"
    return f"TRY_CAST(regexp_extract({expr}, '{pattern}', 1) AS DECIMAL(24,2))"


def try_cast_date(expr: str) -> str:
    """Return SQL that casts a string to a date, or null if it is invalid."""
    pattern = r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})\s*$"
    return f"TRY_CAST(regexp_extract({expr}, '{pattern}', 1) AS DATE)"


def explode_date_range(start: str, end: str) -> str:
    """Return a select expression that yields one row per date from start to end, inclusive."""
    return f"unnest(generate_series({start}, {end}, INTERVAL 1 DAY))::DATE"


def is_off(difference: str, total: str = "total") -> str:
    """Return a predicate that is true when the difference exceeds the default tolerance."""
    return f"(abs({difference}) > 1000 + 0.005 * abs({total}))"


def select_first_per_key(
    source: str, key: str = "portfolio_id, as_of_date", order: str = "line_id"
) -> str:
    """Return SQL that drops rows with a null date and deduplicates to the first row per key."""
    return f"""SELECT * FROM {source} WHERE as_of_date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1"""


def select_with_trend(
    source: str, partition_by: str = "portfolio_id", value_col: str = "total"
) -> str:
    """Return SQL that adds the weekly change and its rolling average."""
    return f"""SELECT *, {MEAN_CHANGE} AS rolling_change
        FROM (SELECT *, {value_col} - lag({value_col}) OVER (
            PARTITION BY {partition_by} ORDER BY as_of_date) AS weekly_change FROM {source})
        WINDOW rolling AS (PARTITION BY {partition_by} ORDER BY as_of_date ROWS 3 PRECEDING)"""


def select_with_baseline(
    source: str,
    partition_by: str = "portfolio_id",
    value_col: str = "total",
    anchor: str = "DATE '2017-06-01'",
) -> str:
    """Return SQL that adds the baseline date and the cumulative change since that date."""
    return f"""SELECT *, CASE WHEN as_of_date >= baseline_date THEN {value_col} - max({value_col})
            FILTER (as_of_date = baseline_date) OVER (PARTITION BY {partition_by})
        END AS cumulative_change
        FROM (SELECT *, coalesce(min(as_of_date) FILTER (as_of_date >= {anchor}) OVER s,
                                 min(as_of_date) OVER s) AS baseline_date
              FROM {source} WINDOW s AS (PARTITION BY {partition_by}))"""


def select_recent_years(source: str, years: str = "5") -> str:
    """Return SQL that keeps rows within ``years`` years of each portfolio's latest date."""
    return f"""SELECT * FROM {source} QUALIFY as_of_date >=
        max(as_of_date) OVER (PARTITION BY portfolio_id) - to_years({years})"""


def unpivot_columns(source: str, columns: Sequence[str] = AMOUNTS) -> str:
    """Return SQL that unpivots the given columns into ``category`` and ``amount``."""
    return render_per_column(
        f"SELECT *, '@' AS category, @ AS amount FROM {source}", columns, " UNION ALL "
    )


def parse_csv_column(source: str, csv_col: str) -> str:
    """Return SQL that parses a CSV string column into ``header``, ``records`` and ``defect``."""
    field_pattern = r'(?:"(?:[^"]|"")*"(?:[^",\n][^,\n]*)?|[^",\n][^,\n]*|)'
    quoted_pattern = r'^"((?:[^"]|"")*)"'
    return rf"""
        WITH ended AS (
            SELECT *, regexp_replace(coalesce({csv_col}, ''), '^\x{{feff}}', '')
                      || chr(13) || chr(10) AS csv
            FROM {source}),
        lined AS (
            SELECT *, regexp_full_match(csv, '(?:{field_pattern}[,\n])*') AS closed,
                   [regexp_replace(line, '\r?\n$', ',')
                    FOR line IN regexp_extract_all(csv, '{field_pattern}(?:,{field_pattern})*\n')] AS lines
            FROM ended),
        split AS (
            SELECT *, [[replace(regexp_extract(f, '{quoted_pattern}', 1), '""', '"')
                        || regexp_replace(f, '{quoted_pattern}', '')
                        FOR f IN regexp_extract_all(line, '({field_pattern}),', 1)]
                       FOR line IN lines IF line != ','] AS parts
            FROM lined)
        SELECT * EXCLUDE (csv, closed, lines, parts), parts[1] AS header, parts[2:] AS records,
               CASE WHEN NOT closed OR list_max([len(r) FOR r IN parts]) > len(parts[1])
                    THEN 'malformed' WHEN len(parts) = 0 THEN 'empty' END AS defect
        FROM split"""


def trim_header_name(name: str) -> str:
    """Return SQL that strips leading and trailing whitespace from a header name."""
    return rf"regexp_replace({name}, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')"


def normalize_header_name(name: str) -> str:
    """Return SQL that normalizes a header name to the store's column naming convention."""
    return f"replace(lower({trim_header_name(name)}), ' ', '_')"


AMOUNTS_AS_DOUBLE = render_per_column("@::DOUBLE AS @")
ZERO_FILLED_AMOUNTS = render_per_column("coalesce(@, 0) AS @")
COMPONENT_SUM_EXPR = "(" + render_per_column("coalesce(@, 0)", COMPONENTS, " + ") + ")"
ROW_EXCEEDS_TOLERANCE = is_off(f"{COMPONENT_SUM_EXPR} - total")
ANY_NULL = "(" + render_per_column("@ IS NULL", glue=" OR ") + ")"
ANY_NEGATIVE_COMPONENT = "(" + render_per_column("@ < 0", COMPONENTS, " OR ") + ")"
TREND_COLUMNS = (
    "total::DOUBLE AS total, weekly_change::DOUBLE AS weekly_change, rolling_change"
)

STORE_CTE = f"store AS ({select_first_per_key('holdings_wide')})"
SERIES_CTE = f"{STORE_CTE}, series AS (SELECT portfolio_id, as_of_date, {ZERO_FILLED_AMOUNTS} FROM store)"
RECENT_CTE = f"{SERIES_CTE}, recent AS ({select_recent_years('series')})"
TREND_CTE = f"{SERIES_CTE}, trend AS ({select_with_trend('series')})"

_ENTRY_KEY = "portfolio_id, as_of_date, category"
ENTRIES_CTE = f"""entries AS (
    {select_first_per_key("(FROM holdings_long WHERE category IS NOT NULL)", _ENTRY_KEY)})"""
MERGED_ENTRIES_CTE = f"""spelled AS (
    SELECT * REPLACE (if(lower(category) = 'total', 'total', category) AS category)
    FROM holdings_long WHERE category IS NOT NULL),
entries AS ({select_first_per_key("spelled", _ENTRY_KEY)})"""

TYPED_WIDE_CTE = f"""typed_wide AS (
    SELECT line_id, portfolio_id, {try_cast_date("as_of_date")} AS as_of_date, {render_per_column(number("@") + " AS @")}
    FROM wide_text)"""
TYPED_LONG_CTE = f"""typed_long AS (
    SELECT line_id, portfolio_id, {try_cast_date("as_of_date")} AS as_of_date, category,
           {number("amount")} AS amount, coalesce(lower(category) = 'total', false) AS is_total
    FROM long_text)"""

PAYLOADS_CTE = f"""parsed AS ({parse_csv_column("(SELECT DISTINCT * FROM fetch_responses)", "body")}),
payloads AS (
    SELECT *, CASE WHEN http_status IS NULL THEN 'no_answer'
                   WHEN http_status >= 400 THEN 'http_error'
                   WHEN defect = 'empty' THEN 'empty_body'
                   WHEN defect = 'malformed' THEN 'malformed'
                   WHEN len(records) = 0 THEN 'no_rows' END AS error,
           [{normalize_header_name("name")} FOR name IN header] AS names,
           error IS NULL AND len(names) = len(list_distinct(names))
               AND list_sort([n FOR n IN names IF n != 'as_of_date']) = {sorted(AMOUNTS)}
               AS conforms,
           row_number() OVER (
               PARTITION BY portfolio_id, requested_date ORDER BY response_id) AS call_no
    FROM parsed),
payload_rows AS (
    SELECT response_id, portfolio_id, requested_date, conforms, row_no,
           list_contains(names, 'as_of_date') AS has_date,
           {try_cast_date("fields[list_position(names, 'as_of_date')]")} AS stated_date,
           if(has_date, stated_date, requested_date) AS as_of_date,
           {render_per_column(number("fields[list_position(names, '@')]") + " AS @")}
    FROM (SELECT *, unnest(records) AS fields, generate_subscripts(records, 1)::INT AS row_no
          FROM payloads WHERE error IS NULL)),
answers AS (
    SELECT * FROM payloads WHERE call_no <= 3 AND error IS NULL
    QUALIFY row_number() OVER (PARTITION BY portfolio_id, requested_date ORDER BY call_no) = 1)"""
