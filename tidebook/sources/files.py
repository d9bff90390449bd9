"""Read CSV files with structural validation, and assign line IDs in file order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    input_file_block_start,
    input_file_name,
    lit,
    monotonically_increasing_id,
    raise_error,
    row_number,
    shiftleft,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tidebook.columns import LINE_ID, column
from tidebook.functions.csv_text import field_count, has_unclosed_quote
from tidebook.operators.hot_groups import with_position

# Standard CSV. By default, Spark escapes quotes with backslashes and trims whitespace on write.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "enforceSchema": False,
}
FILE_COLUMN = "_file"

# Low bits of a line ID reserved for the position within a file. The high bits hold the file index.
_FILE_POSITION_BITS = 41


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV file, or of a directory of files sharing a header."""
    return spark.read.options(**CSV_DIALECT, multiLine=True).csv(path).columns


def read_csv_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, or a directory of files sharing a header, with all columns as strings.

    Short rows are padded with nulls. A row with extra fields or a mismatched header fails the
    read, where Spark would otherwise silently drop or misalign values.

    Files larger than ``spark.sql.files.maxPartitionBytes`` are first scanned in parallel for
    quoted line breaks. Files without any are split across tasks.
    """
    header = read_csv_header(spark, path)
    schema = StructType(
        [StructField(name, StringType()) for name in (*header, "_uneven")]
    )
    options = CSV_DIALECT | {
        "columnPruning": False,
        "columnNameOfCorruptRecord": "_uneven",
    }
    df = spark.read.options(**options, multiLine=True).csv(path, schema)

    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    is_large = col("_metadata.file_size") > max_partition_bytes
    file_path = col("_metadata.file_path")
    multiline_files = collect_set(when(has_unclosed_quote(col("value")), file_path))
    large_file_lines_df = spark.read.text(path).where(is_large)
    n_lines, unsplittable_paths = large_file_lines_df.agg(
        count("*"), multiline_files
    ).first()
    if n_lines:
        should_split = is_large & ~file_path.isin(unsplittable_paths)
        splittable_df = (
            spark.read.options(**options).csv(path, schema).where(should_split)
        )
        df = df.where(~should_split).union(splittable_df)

    corrupt_record = col("_uneven")
    error = raise_error(
        concat(lit("a CSV row is longer than its header: "), corrupt_record)
    )
    has_no_extra_fields = when(
        field_count(corrupt_record) > len(header), error
    ).isNull()
    # Spark rejects scans that reference only the corrupt record column, as a count would.
    # This predicate references a data column without filtering out any rows.
    data_column_predicate = coalesce(corrupt_record, *map(column, header[:1])).isNull()
    return df.where(has_no_extra_fields | data_column_predicate).drop("_uneven")


def list_input_files(df: DataFrame) -> DataFrame:
    """Return a DataFrame of input file paths, including empty files. Paths stay in the JVM."""
    spark = df.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, encoder).toDF(), spark
    ).toDF(FILE_COLUMN)


def with_file_order_line_id(df: DataFrame, file_format: str) -> DataFrame:
    """Add a ``line_id``, if missing, that increases by file name and position within the file."""
    if LINE_ID in df.columns:
        return df
    if file_format == "parquet":
        position = col("_metadata.row_index") + 1
        indexed_df = df.withColumns(
            {FILE_COLUMN: input_file_name(), "_place": position}
        )
    else:
        # A text block has fewer lines than bytes, so byte offset plus row number is unique per file.
        block_cols = {
            "_block": input_file_block_start(),
            "_read": monotonically_increasing_id(),
        }
        block_row_number = row_number().over(
            Window.partitionBy(FILE_COLUMN, "_block").orderBy("_read")
        )
        indexed_df = df.withColumns({FILE_COLUMN: input_file_name(), **block_cols})
        indexed_df = indexed_df.withColumn(
            "_place", col("_block") + block_row_number
        ).drop(*block_cols)
    files_df = with_position(list_input_files(df), (), [FILE_COLUMN], "_file_no")
    line_id = shiftleft(col("_file_no") - 1, _FILE_POSITION_BITS) + col("_place")
    return (
        indexed_df.join(files_df, FILE_COLUMN, "left")
        .withColumn(LINE_ID, line_id)
        .drop(FILE_COLUMN, "_file_no", "_place")
    )
