"""DuckDB SQL equivalents of the models that have a closed-form solution."""

from tidebook.queries.dataset_sql import STORE_CTE, unpivot_columns, select_recent_years

CHANGE_FORECAST = f"""WITH {STORE_CTE},
grown AS (
    SELECT *, lag(total::DOUBLE) OVER w AS earlier,
           if(earlier IS NULL, NULL, least(greatest(total::DOUBLE / earlier - 1, -0.01), 0.01)) AS y
    FROM store WHERE total > 0 WINDOW w AS (PARTITION BY portfolio_id ORDER BY as_of_date)),
examples AS (
    SELECT *, last(y) OVER v AS a, avg(y) OVER v AS b FROM grown
    WINDOW v AS (
        PARTITION BY portfolio_id ORDER BY as_of_date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
    QUALIFY count(y) OVER v = 4),
model AS (
    SELECT var_pop(a) AS aa, var_pop(b) AS bb, covar_pop(a, b) AS ab,
           if(aa * bb - ab * ab > 1e-12 * aa * bb, aa * bb - ab * ab, NULL) AS determinant,
           (covar_pop(a, y) * bb - covar_pop(b, y) * ab) / determinant AS weight_a,
           (covar_pop(b, y) * aa - covar_pop(a, y) * ab) / determinant AS weight_b,
           avg(y) - weight_a * avg(a) - weight_b * avg(b) AS constant
    FROM examples WHERE as_of_date < DATE '2025-01-01')
SELECT portfolio_id, as_of_date, total::DOUBLE AS total,
       earlier * (SELECT 1 + constant + weight_a * a + weight_b * b FROM model) AS predicted_total
FROM examples WHERE as_of_date >= DATE '2025-01-01'"""

TREND_PROJECTION = f"""WITH {STORE_CTE},
timed AS (
    SELECT *, (as_of_date - max(as_of_date) OVER (PARTITION BY portfolio_id))::HUGEINT AS x
    FROM ({select_recent_years("store")})),
points AS (
    SELECT *, (amount * 100)::HUGEINT AS y FROM ({unpivot_columns("timed")}) WHERE amount IS NOT NULL)
SELECT portfolio_id, category, count(*) AS n_points,
       0.07 * (n_points * sum(x * y) - sum(x) * sum(y))::DOUBLE
           / (n_points * sum(x * x) - sum(x) * sum(x))::DOUBLE AS slope_per_week,
       avg(amount) + slope_per_week * (52 - avg(x) / 7) AS projected_amount
FROM points GROUP BY portfolio_id, category HAVING count(*) >= 2"""
