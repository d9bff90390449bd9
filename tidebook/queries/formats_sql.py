"""DuckDB SQL equivalents of the conversion and reshaping queries."""

from tidebook.queries.dataset import AMOUNTS, COMPONENTS
from tidebook.queries.dataset_sql import (
    AMOUNTS_AS_DOUBLE,
    MERGED_ENTRIES_CTE,
    TYPED_LONG_CTE,
    TYPED_WIDE_CTE,
    parse_csv_column,
    try_cast_date,
    render_per_column,
    unpivot_columns,
    number,
)
from tidebook.queries.upkeep_sql import MERGED_CTE

_LINE_COLUMNS = "line_id, portfolio_id, as_of_date"
_LONG_LINE_COLUMNS = f"{_LINE_COLUMNS}, category, amount::DOUBLE AS amount"
_POSITION = """row_number() OVER (
    PARTITION BY portfolio_id ORDER BY as_of_date NULLS LAST, line_id) AS position"""

CSV_SCAN = f"""WITH parsed AS ({parse_csv_column("csv_files", "content")}),
data_rows AS (
    SELECT file_id, portfolio_id, layout, header, unnest(records) AS fields,
           generate_subscripts(records, 1)::INT AS row_no
    FROM parsed
    WHERE defect IS NULL AND len(header) = len(list_distinct(header)) AND list_has_all(header,
        if(layout = 'long', ['as_of_date', 'category', 'amount'], ['as_of_date', 'total'])))
SELECT file_id, row_no, column_no, portfolio_id,
       {try_cast_date("fields[list_position(header, 'as_of_date')]")} AS as_of_date,
       if(layout = 'long', nullif(fields[list_position(header, 'category')], ''), header[column_no])
           AS category,
       {number("fields[column_no]")}::DOUBLE AS amount
FROM (SELECT *, generate_subscripts(header, 1)::INT AS column_no FROM data_rows)
WHERE if(layout = 'long', header[column_no] = 'amount', header[column_no] != 'as_of_date')"""

CSV_APPEND = f"""SELECT 1 AS batch_no, {_LINE_COLUMNS}, {AMOUNTS_AS_DOUBLE} FROM holdings_wide
UNION ALL SELECT 2, {_LINE_COLUMNS}, {AMOUNTS_AS_DOUBLE} FROM wide_incoming"""

PARQUET_WIDE = (
    f"WITH {TYPED_WIDE_CTE} SELECT {_LINE_COLUMNS}, {AMOUNTS_AS_DOUBLE} FROM typed_wide"
)

PARQUET_LONG = (
    f"WITH {TYPED_LONG_CTE} SELECT {_LONG_LINE_COLUMNS}, is_total FROM typed_long"
)

COERCE_NUMERIC = PARQUET_WIDE

LOAD_WIDE = f"""WITH {TYPED_WIDE_CTE}
SELECT {_LINE_COLUMNS}, {render_per_column("coalesce(@, 0)::DOUBLE AS @")}, {_POSITION} FROM typed_wide"""

SORT_BY_DATE = (
    f"SELECT {_LINE_COLUMNS}, {AMOUNTS_AS_DOUBLE}, {_POSITION} FROM holdings_wide"
)

SORT_LONG = f"""WITH {TYPED_LONG_CTE}
SELECT {_LONG_LINE_COLUMNS}, row_number() OVER (
    PARTITION BY portfolio_id ORDER BY as_of_date NULLS LAST, category NULLS LAST, line_id
) AS position
FROM typed_long"""

SELECT_COMPONENTS = f"SELECT {_LINE_COLUMNS}, {render_per_column('@::DOUBLE AS @', COMPONENTS)} FROM holdings_wide"

WIDE_TO_LONG = f"SELECT {_LONG_LINE_COLUMNS} FROM ({unpivot_columns('holdings_wide')})"

LONG_TO_WIDE = f"""WITH {MERGED_ENTRIES_CTE}
SELECT portfolio_id, as_of_date, {render_per_column("max(amount::DOUBLE) FILTER (category = '@') AS @")},
       coalesce(sum(amount) FILTER (category NOT IN {AMOUNTS}), 0)::DOUBLE AS unmapped,
       count(*) FILTER (category NOT IN {AMOUNTS}) AS n_unmapped
FROM entries GROUP BY portfolio_id, as_of_date"""

SPLIT_TOTAL = f"""
SELECT {_LONG_LINE_COLUMNS}, coalesce(lower(category) = 'total', false) AS is_total FROM holdings_long"""

APPEND_UNION = f"SELECT * EXCLUDE (batch_no) FROM ({CSV_APPEND})"

CONSOLIDATE_CSV_STORE = f"""WITH kept AS (
    FROM ({CSV_SCAN}) QUALIFY row_number() OVER (
        PARTITION BY portfolio_id, as_of_date, nullif(category, '')
        ORDER BY file_id, row_no, column_no) = 1)
SELECT portfolio_id, row_number() OVER (PARTITION BY portfolio_id
           ORDER BY as_of_date NULLS LAST, nullif(category, '') NULLS LAST) AS position,
       as_of_date, nullif(category, '') AS category, amount
FROM kept"""

PUBLISH_EXPORTS = f"""WITH {MERGED_CTE}
SELECT unnest(['wide_csv', 'wide_parquet', 'long_csv', 'long_parquet']) AS export, * FROM (
    SELECT portfolio_id, category, count(*) AS n_rows, count(*) - count(amount) AS n_null,
           max(as_of_date) AS last_date, coalesce(sum(amount), 0)::DOUBLE AS amount_sum
    FROM ({unpivot_columns("merged")}) GROUP BY portfolio_id, category)"""
