"""Parquet and CSV tables stored as plain directories, with atomic writes.

A table is an ordinary directory that any tool can read, and reads are always plain file scans.
Writes are staged and then renamed into place. A hidden metadata file stores the schema and layout;
externally written files without metadata are also read as a table. Concurrent writers are not
supported, and a DataFrame read from a table is valid only until its files are replaced.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Collection
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set
from pyspark.sql.types import DateType, DecimalType, StringType, StructField, StructType

from tidebook.columns import column, require_same_columns
from tidebook.errors import ConcurrentWriteError, MissingStoreError, TidebookError
from tidebook.operators.joins import bytes_in_memory, filter_by_keys
from tidebook.session import materialize
from tidebook.sources.files import CSV_DIALECT, read_csv_header, read_csv_as_text
from tidebook.sources.folders import Folder
from tidebook.sources.layout import Layout
from tidebook.sources.staging import StagedWrite, Staging

# CSV files with quoted newlines are not splittable across tasks, so cap the records per file.
_CSV_WRITE_OPTIONS = CSV_DIALECT | {
    "lineSep": "\n",
    "emptyValue": "",
    "maxRecordsPerFile": 2_000_000,
}
_CSV_READ_OPTIONS = CSV_DIALECT | {"lineSep": "\n", "mode": "FAILFAST"}

_METADATA_FILE = "_table.json"
_VISIBLE_FILES_GLOB = "[^._]*"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _TableMetadata:
    """Sidecar metadata. ``foreign_up_to`` marks the last external file name in sort order."""

    layout: Layout
    schema: StructType
    n_writes: int = 0
    foreign_up_to: str = ""

    @classmethod
    def from_json(cls, text: str) -> _TableMetadata:
        fields = json.loads(text)
        layout = Layout(**fields["layout"])
        schema = StructType.fromJson(fields["schema"])
        return cls(**fields | {"layout": layout, "schema": schema})

    def to_json(self) -> str:
        nested = {"layout": asdict(self.layout), "schema": self.schema.jsonValue()}
        return json.dumps(vars(self) | nested)

    def next_prefix(self) -> str:
        """Return a file name prefix that sorts new files after all existing ones."""
        return f"{self.foreign_up_to}update-{self.n_writes:08d}-"


class Table:
    """A Parquet or CSV table stored at ``path``.

    ``layout`` applies when the table is created or overwritten, and defaults to the stored layout.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: Layout | None = None
    ) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self._staging = Staging(self._folder)
        self._layout = layout
        self.path = self._folder.path

    @property
    def layout(self) -> Layout:
        """The configured layout, falling back to the stored layout."""
        return self._layout or (self._current().layout if self.exists() else Layout())

    def exists(self) -> bool:
        """Return whether the path holds a committed write or external files of a single format."""
        return self.is_own() or self._foreign_format() is not None

    def is_own(self) -> bool:
        """Return whether this library has written to the table."""
        return self._own_note() is not None

    def read(self, partitions: Column | None = None) -> DataFrame:
        """Read the table, optionally filtering on its string-typed partition columns."""
        return self._scan(self._current(), partitions)

    def read_as_text(self) -> DataFrame:
        """Read the table, leaving CSV date and decimal columns as unparsed strings."""
        metadata = self._current()
        unparsed_types = (
            (DateType, DecimalType) if metadata.layout.file_format == "csv" else ()
        )
        fields = [
            _text(f.name) if isinstance(f.dataType, unparsed_types) else f
            for f in metadata.schema
        ]
        return self._scan(replace(metadata, schema=StructType(fields)))

    def beside(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that ``rows`` would be written to."""
        metadata = self._current()
        return self._scan_folders(
            metadata,
            _collect_partition_dirs(_cast_to_schema(rows, metadata), metadata.layout),
        )

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return stored rows whose key appears in ``rows``, which is evaluated more than once.

        Only the relevant partitions are scanned, and a small batch filters them without a shuffle.
        """
        return self._probe(self._current(), rows)[0]

    def absent(self, rows: DataFrame) -> DataFrame:
        """Return the input rows whose key is not in the table."""
        if not self.exists():
            return rows
        metadata = self._current()
        matched_df, key_bytes = self._probe(metadata, rows)
        return filter_by_keys(
            rows, matched_df, metadata.layout.key, key_bytes, "left_anti"
        )

    def replace(self, rows: DataFrame, in_ranges: bool = False) -> Table:
        """Overwrite the table with ``rows``, which may be derived from the table itself.

        Set ``in_ranges`` to skip the shuffle when the input is already range-partitioned by the
        partition columns and key.
        """
        previous_metadata = self._own_note()
        layout = self.layout
        if not previous_metadata and self._folder.names(_VISIBLE_FILES_GLOB):
            if self._foreign_format() != layout.file_format:
                raise TidebookError(
                    f"{self.path} holds other files, which a table would displace"
                )
        write = self._stage(rows, layout, in_ranges)
        if layout.partitions and not Folder(self.spark, write.path).names(
            _VISIBLE_FILES_GLOB
        ):
            # External readers need at least one file to infer the schema.
            placeholder_dir = "/".join(f"{name}=0" for name in layout.partitions)
            _write_files(
                rows.limit(0),
                f"{write.path}/{placeholder_dir}",
                Layout((), {}, layout.file_format),
            )
        write.swap()
        return self._commit(
            write,
            _TableMetadata(
                layout,
                rows.schema,
                previous_metadata.n_writes if previous_metadata else 0,
            ),
        )

    def append(self, rows: DataFrame) -> Table:
        """Append rows, matching columns by name, in files that sort after the existing ones.

        Creates the table if needed. A single-file table is converted to a directory of the same
        name, with the original file sorting first.
        """
        return (
            self._extend(self._current(), rows, ())
            if self.exists()
            else self.replace(rows)
        )

    def add_new(self, rows: DataFrame) -> Table:
        """Insert rows with new keys without rewriting any files. Input keys must be unique."""
        if not self.exists():
            return self.replace(rows)
        new_df = materialize(self.absent(rows))
        return self if new_df.isEmpty() else self.append(new_df)

    def upsert(self, rows: DataFrame) -> Table:
        """Insert rows, replacing stored rows with the same key. Input keys must be unique.

        Only partitions containing an updated row are rewritten; inserts into other partitions are
        appended as new files. ``rows`` is evaluated more than once.
        """
        if not self.exists():
            return self.replace(rows)
        metadata = self._current()
        rows = _enforce_schema(rows, metadata)
        matched_df, key_bytes = self._probe(metadata, rows)
        if key_bytes == 0:
            return self
        partition_dirs = _collect_partition_dirs(matched_df, metadata.layout)
        existing_df = self._scan_folders(metadata, partition_dirs)
        unchanged_df = filter_by_keys(
            existing_df, rows, metadata.layout.key, key_bytes, "left_anti"
        )
        return self._extend(metadata, unchanged_df.union(rows), partition_dirs)

    def replace_where(
        self, rows: DataFrame, condition: Column, partitions: Column
    ) -> Table:
        """Replace the stored rows matching ``condition``, which must lie within ``partitions``."""
        metadata = self._current()
        partition_dirs = _collect_partition_dirs(
            self._scan(metadata, partitions).where(condition), metadata.layout
        )
        unchanged_df = self._scan_folders(metadata, partition_dirs).where(
            ~condition.eqNullSafe(True)
        )
        return self._extend(
            metadata,
            unchanged_df.union(_enforce_schema(rows, metadata)),
            partition_dirs,
        )

    def _own_note(self) -> _TableMetadata | None:
        self._staging.complete()
        if self._folder.is_file() or not self._folder.exists(_METADATA_FILE):
            return None
        return _TableMetadata.from_json(self._folder.read_text(_METADATA_FILE))

    def _foreign_format(self) -> str | None:
        extensions = {
            name.rpartition(".")[2] for name in self._folder.names(_VISIBLE_FILES_GLOB)
        }
        return extensions.pop() if extensions in ({"csv"}, {"parquet"}) else None

    def _current(self) -> _TableMetadata:
        if metadata := self._own_note():
            return metadata
        if not (file_format := self._foreign_format()):
            raise MissingStoreError(f"no table has been written at {self.path}")
        if file_format == "csv":
            schema = StructType(
                list(map(_text, read_csv_header(self.spark, self.path)))
            )
        else:
            schema = self.spark.read.parquet(self.path).schema
        return _TableMetadata(
            Layout((), {}, file_format),
            schema,
            0,
            self._folder.names(_VISIBLE_FILES_GLOB)[-1] + ".",
        )

    def _scan(
        self, metadata: _TableMetadata, partitions: Column | None = None
    ) -> DataFrame:
        layout = metadata.layout
        if layout.file_format == "csv" and metadata.foreign_up_to:
            rows = read_csv_as_text(self.spark, self.path)
        else:
            schema = StructType([*metadata.schema, *map(_text, layout.partitions)])
            csv_options = _CSV_READ_OPTIONS | {
                "multiLine": _may_contain_newlines(metadata.schema)
            }
            options = csv_options if layout.file_format == "csv" else {}
            rows = self.spark.read.load(
                self.path, layout.file_format, schema, **options
            )
        return (rows if partitions is None else rows.where(partitions)).drop(
            *layout.partitions
        )

    def _scan_folders(
        self, metadata: _TableMetadata, partition_dirs: Collection[str]
    ) -> DataFrame:
        partition_dir_col = _folder({name: name for name in metadata.layout.partitions})
        return self._scan(metadata, partition_dir_col.isin(*partition_dirs))

    def _probe(
        self, metadata: _TableMetadata, rows: DataFrame
    ) -> tuple[DataFrame, int]:
        """Return the stored rows matching the input keys, and the size of those keys in bytes."""
        key_cols = metadata.layout.key
        if not key_cols:
            raise TidebookError(f"the table at {self.path} has no key to match rows by")
        keys_df = _cast_to_schema(rows.select(*map(column, key_cols)), metadata)
        partition_dirs_agg = collect_set(_folder(metadata.layout.partitions))
        partition_dirs, key_bytes = keys_df.agg(
            partition_dirs_agg, bytes_in_memory(key_cols)
        ).first()
        existing_df = self._scan_folders(metadata, partition_dirs)
        return (
            filter_by_keys(existing_df, keys_df, key_cols, key_bytes, "left_semi"),
            key_bytes,
        )

    def _extend(
        self, metadata: _TableMetadata, rows: DataFrame, overwrite_dirs: Collection[str]
    ) -> Table:
        """Write rows, overwriting the partitions in ``overwrite_dirs`` and appending to others."""
        write = self._stage(
            _enforce_schema(rows, metadata),
            replace(metadata.layout, key=self.layout.key),
        )
        if "" in overwrite_dirs:
            write.swap()
            return self._commit(write, metadata)
        staging_dir, partition_dirs = Folder(self.spark, write.path), [""]
        for _ in metadata.layout.partitions:
            partition_dirs = [
                f"{parent}{name}/"
                for parent in partition_dirs
                for name in staging_dir.names("*=*", parent)
            ]
        if not partition_dirs and not overwrite_dirs:
            return self
        added_files = []
        for partition_dir in set(partition_dirs).difference(overwrite_dirs):
            for name in staging_dir.names(_VISIBLE_FILES_GLOB, partition_dir):
                added_files.append(partition_dir + metadata.next_prefix() + name)
                staging_dir.move(partition_dir + name, added_files[-1])
        if self._folder.is_file():
            write.swap(keep_as=self._staging.name)
            return self._commit(write, metadata)
        for partition_dir in overwrite_dirs:
            staging_dir.make(partition_dir)
            write.swap(partition_dir)
        for name in added_files:
            write.add(name)
        write.swap(_METADATA_FILE)
        return self._commit(write, metadata)

    def _stage(
        self, rows: DataFrame, layout: Layout, in_ranges: bool = False
    ) -> StagedWrite:
        write = StagedWrite(self._staging)
        _write_files(rows, write.path, layout, in_ranges)
        return write

    def _commit(self, write: StagedWrite, metadata: _TableMetadata) -> Table:
        current_metadata = self._own_note()
        if current_metadata and current_metadata.n_writes != metadata.n_writes:
            raise ConcurrentWriteError(
                f"{self.path} was changed by another writer; run again"
            )
        updated_metadata = replace(metadata, n_writes=metadata.n_writes + 1)
        Folder(self.spark, write.path).write_text(
            _METADATA_FILE, updated_metadata.to_json()
        )
        write.commit()
        _log.info("published %s", self.path)
        return self


def _write_files(
    rows: DataFrame, path: str, layout: Layout, in_ranges: bool = False
) -> None:
    partition_cols = list(layout.partitions)
    rows = rows.withColumns(
        {name: F.expr(expr) for name, expr in layout.partitions.items()}
    )
    if layout.key:
        sort_cols = [
            *partition_cols,
            *(column(name).asc_nulls_last() for name in layout.key),
        ]
        # Range partitioning on the full key spreads a large series across multiple files.
        rows = (
            rows.sortWithinPartitions(*sort_cols)
            if in_ranges
            else rows.orderBy(*sort_cols)
        )
    options = _CSV_WRITE_OPTIONS if layout.file_format == "csv" else {}
    rows.write.save(
        path, layout.file_format, "errorifexists", partition_cols, **options
    )


def _folder(partitions: dict[str, str]) -> Column:
    """Build each row's partition path, e.g. ``as_of_year=2025/``; empty if unpartitioned."""
    segments = (f"'{name}=' || {expr} || '/'" for name, expr in partitions.items())
    return F.expr(" || ".join(segments) or "''")


def _collect_partition_dirs(rows: DataFrame, layout: Layout) -> list[str]:
    return rows.agg(collect_set(_folder(layout.partitions))).first()[0]


def _enforce_schema(rows: DataFrame, metadata: _TableMetadata) -> DataFrame:
    """Cast rows to the table schema, raising on extra or missing columns."""
    require_same_columns(rows.columns, metadata.schema.names)
    return _cast_to_schema(rows, metadata)


def _cast_to_schema(rows: DataFrame, metadata: _TableMetadata) -> DataFrame:
    input_cols = set(rows.columns)
    return rows.select(
        *(
            column(f.name).cast(f.dataType)
            for f in metadata.schema
            if f.name in input_cols
        )
    )


def _text(name: str) -> StructField:
    return StructField(name, StringType())


def _may_contain_newlines(schema: StructType) -> bool:
    return any(
        isinstance(f.dataType, StringType) or not f.name.isprintable() for f in schema
    )
