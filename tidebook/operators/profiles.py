"""Data profiling: row counts, column names and cardinality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    lpad,
    when,
    xxhash64,
    year,
)

from tidebook.columns import CATEGORY, DATE, Keys, amount_columns


def profile_wide(wide: DataFrame, keys: Keys = ()) -> DataFrame:
    """Return the row count per series and the pipe-delimited date and amount column names."""
    column_names = lit("|".join([DATE, *amount_columns(wide, keys)]))
    return wide.groupBy(*keys).agg(
        count("*").alias("n_rows"), column_names.alias("column_names")
    )


def profile_long(long: DataFrame, keys: Keys = ()) -> DataFrame:
    """Count rows and distinct categories per series, by exact string match and including totals."""
    return long.groupBy(*keys).agg(
        count("*").alias("n_rows"), count_distinct(CATEGORY).alias("n_categories")
    )


def profile_long_approx(
    long: DataFrame, keys: Keys, precision_bits: int = 15
) -> DataFrame:
    """Return exact row counts and approximate distinct counts per period.

    The periods are each year, ``'undated'`` and ``'all'``. The table is scanned once and only
    HyperLogLog sketches are shuffled. The standard error is about 0.6% at the default precision.
    """
    has_category = col(CATEGORY).isNotNull()
    sketch_inputs = {
        "n_portfolios": xxhash64(*keys),
        "n_categories": when(has_category, xxhash64(CATEGORY)),
        "n_series": when(has_category, xxhash64(*keys, CATEGORY)),
    }
    yearly_sketches = long.groupBy(year(DATE).alias("_year")).agg(
        count("*").alias("n_rows"),
        *(
            hll_sketch_agg(value, precision_bits).alias(name)
            for name, value in sketch_inputs.items()
        ),
    )
    period_label = coalesce(lpad(col("_year").cast("string"), 4, "0"), lit("undated"))
    return (
        yearly_sketches.withColumn("period", explode(array(period_label, lit("all"))))
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
    )
