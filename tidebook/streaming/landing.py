"""Read a landing zone as a stream.

Spark may replay the last micro-batch after a restart. All jobs in this package write absolute
values by key rather than increments, so replays are idempotent. No job sets a watermark, because
a week's data may arrive years late and must still be processed.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_contains, count
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidebook.columns import METADATA_COLUMNS, column
from tidebook.sources.files import CSV_DIALECT, FILE_COLUMN


@dataclass(frozen=True)
class LandingZone:
    """A directory or glob of incoming Parquet, CSV or JSON files with a declared schema.

    Without a trigger ``interval`` such as ``'10 minutes'``, a job processes all available files
    and then stops.
    """

    path: str
    schema: StructType | str
    files_per_batch: int | None = None
    interval: str | None = None
    file_format: str = "parquet"

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the landing zone as a streaming DataFrame."""
        reader = spark.readStream.format(self.file_format).schema(self.schema)
        if self.file_format == "csv":
            reader = reader.options(**CSV_DIALECT, multiLine=True)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.load(str(self.path))

    def drifted_files(self, batch_df: DataFrame) -> dict[str, list[str]]:
        """Map each ``_file`` in the batch that has schema drift to its actual columns.

        Spark reads missing columns as nulls and ignores extra ones. Files with an all-null column
        are therefore checked individually. The rest are checked together, bisecting the list while
        its merged schema does not match. JSON files may omit null fields, and CSV headers are
        already validated on read.
        """
        if self.file_format == "csv":
            return {}
        declared_cols = set(batch_df.columns) - {FILE_COLUMN}
        required_cols = declared_cols if self.file_format == "parquet" else set()

        def find_drifted(files: list[str]) -> Iterator[tuple[str, list[str]]]:
            escaped_paths = [
                re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", unquote(file)) for file in files
            ]
            actual_cols = batch_df.sparkSession.read.load(
                escaped_paths, self.file_format, mergeSchema=True
            ).columns
            if (
                required_cols
                <= set(actual_cols)
                <= declared_cols.union(METADATA_COLUMNS)
            ):
                return
            if len(files) == 1:
                yield files[0], actual_cols
            else:
                yield from (*find_drifted(files[::2]), *find_drifted(files[1::2]))

        has_all_null_col = array_contains(
            array(*(count(column(name)) for name in declared_cols)), 0
        )
        all_null_flags = dict(
            batch_df.groupBy(FILE_COLUMN).agg(has_all_null_col).collect()
        )
        file_groups = [[file] for file in all_null_flags if all_null_flags[file]] + [
            [f for f in all_null_flags if not all_null_flags[f]]
        ]
        return dict(
            drifted for group in file_groups if group for drifted in find_drifted(group)
        )

    def start(
        self,
        stream: DataFrame,
        checkpoint: str,
        process_batch: Callable[[DataFrame], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Run ``process_batch`` on each micro-batch, resuming from the checkpoint directory."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )

        def on_batch(batch_df: DataFrame, _: int) -> None:
            process_batch(batch_df)

        return (
            stream.writeStream.foreachBatch(on_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )
