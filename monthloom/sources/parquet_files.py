"""Read Parquet files with schema drift and conform them to one target schema.

Files are landed in one directory per *layout*: the exact names and storage types that the target
columns have in those files. Spark's native reader scans each layout, however many files it
contains, and splits large files by row group.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthloom.sizing import broadcast_if_small
from monthloom.sources.filesystem import Location
from monthloom.sources.landing import for_each_file, safe_file_name, write_file
from monthloom.sources.schemas import to_ddl
from monthloom.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Arrow types that Spark reads directly, mapped to the Spark type to read them as.
_ARROW_TO_SPARK_TYPES = {
    **dict.fromkeys(["int8", "int16", "int32", "int64"], "bigint"),
    **dict.fromkeys(["float", "double"], "double"),
    **dict.fromkeys(["string", "large_string"], "string"),
    **dict.fromkeys(["timestamp[ms]", "timestamp[us]"], "timestamp_ntz"),
}
# Compression codecs and encodings that Arrow can read but Spark can't.
_UNSUPPORTED_CODECS_AND_ENCODINGS = {"BROTLI", "BYTE_STREAM_SPLIT"}
_READ_ERRORS = (pa.ArrowException, OSError, ValueError)


class _StoredColumn(NamedTuple):
    """A landed file's column ``name``, its target column (``feeds``) and read type (``kind``)."""

    feeds: str
    name: str
    kind: str


@dataclass(frozen=True)
class LandedParquet:
    """Parquet files in a shared landing directory.

    ``files`` holds the metadata of every fetched file, plus ``readable`` and ``n_rows``.
    """

    files: DataFrame
    layouts: Sequence[str]
    folder: str
    declared: Mapping[str, str]

    def rows(self, *lineage_columns: str) -> DataFrame:
        """Load readable files: ``lineage_columns`` of ``files``, row number and target columns."""
        readable_df = self.files.filter("readable")
        if not self.layouts:
            columns = {"source_row_number": "bigint", **self.declared}
            null_exprs = [
                f"CAST(NULL AS {dtype}) AS {name.lower()}"
                for name, dtype in columns.items()
            ]
            return readable_df.selectExpr(*lineage_columns, *null_exprs)
        df = reduce(DataFrame.union, map(self._read_layout, self.layouts))
        joined_df = df.join(
            broadcast_if_small(readable_df.select("landed_as", *lineage_columns)),
            "landed_as",
        )
        return joined_df.selectExpr(*lineage_columns, *df.drop("landed_as").columns)

    def _read_layout(self, layout: str) -> DataFrame:
        stored_columns = [_StoredColumn(*column) for column in json.loads(layout)]
        reader = self.files.sparkSession.read.schema(
            to_ddl({c.name: c.kind for c in stored_columns})
        )
        return reader.parquet(f"{self.folder}/{safe_file_name(layout)}").selectExpr(
            "_metadata.file_name AS landed_as",
            "_metadata.row_index + 1 AS source_row_number",
            *(
                _conform_column_sql(name.lower(), dtype, stored_columns)
                for name, dtype in self.declared.items()
            ),
        )


def land_parquet(
    files_df: DataFrame, target_schema: Mapping[str, str], landing_dir: str
) -> LandedParquet:
    """Write the readable files in ``files_df`` to a new shared landing directory.

    ``files_df`` must have the file key as its first column and a ``file_bytes`` column. Every page
    is decoded once, so a file with any corruption is rejected entirely instead of failing, or
    silently truncating, the scan of all the others.
    """
    landing_dir = Location(files_df.sparkSession, landing_dir).uri

    def land_file(file_key: str, content: pa.Buffer) -> Iterator[dict]:
        try:
            file = _open_verified(content)
            stored_columns = _get_spark_readable_columns(file, target_schema)
            if stored_columns is None:
                content, stored_columns = _rewrite_for_spark(file, target_schema)
        except _READ_ERRORS:
            yield {"readable": False}
            return
        layout = _read_schema_json(stored_columns, target_schema)
        file_name = f"{safe_file_name(file_key)}.parquet"
        write_file(f"{landing_dir}/{safe_file_name(layout)}", file_name, content)
        n_rows = file.metadata.num_rows
        yield {
            "readable": True,
            "n_rows": n_rows,
            "layout": layout,
            "landed_as": file_name,
        }

    output_ddl = "readable boolean, n_rows bigint, layout string, landed_as string"
    landed_df = materialize(
        for_each_file(files_df, land_file, output_ddl), f"{landing_dir}/files"
    )
    layout_stats = (
        landed_df.groupBy("layout")
        .agg(F.count("*"), F.min(files_df.columns[0]))
        .collect()
    )
    for layout, n_files, first_key in layout_stats:
        if layout is None:
            logger.warning(
                "unreadable Parquet files: %d, the first being %s", n_files, first_key
            )
    layouts = sorted(layout for layout, *_ in layout_stats if layout is not None)
    return LandedParquet(landed_df, layouts, landing_dir, target_schema)


def column_names(files_df: DataFrame) -> DataFrame:
    """Return each fetched file's ``column_names``, or null if it isn't readable Parquet."""

    def read_column_names(_: str, content: pa.Buffer) -> Iterator[dict]:
        try:
            yield {"column_names": _open_verified(content).schema_arrow.names}
        except _READ_ERRORS:
            yield {"column_names": None}

    return for_each_file(files_df, read_column_names, "column_names array<string>")


def _open_verified(content: pa.Buffer) -> pq.ParquetFile:
    file = pq.ParquetFile(pa.BufferReader(content))
    if file.scan_contents() != file.metadata.num_rows:
        raise ValueError("the pages hold fewer rows than the footer states")
    return file


def _declared_positions(
    file_schema: pa.Schema, target_schema: Mapping[str, str]
) -> list[int]:
    """Return the indices of the file's target columns, sorted by name in code point order."""
    target_names = {name.lower() for name in target_schema}
    sorted_columns = sorted(
        (name, index) for index, name in enumerate(file_schema.names)
    )
    return [index for name, index in sorted_columns if name.lower() in target_names]


def _get_spark_readable_columns(
    file: pq.ParquetFile, target_schema: Mapping[str, str]
) -> list[_StoredColumn] | None:
    """Return the file's target columns, or None if Spark can't disambiguate or decode them."""
    file_schema = file.schema_arrow
    fields = [
        file_schema.field(index)
        for index in _declared_positions(file_schema, target_schema)
    ]
    has_ambiguous_names = len({field.name.lower() for field in fields}) < len(fields)
    has_unsupported_type = any(
        str(field.type) not in _ARROW_TO_SPARK_TYPES for field in fields
    )
    if (
        has_ambiguous_names
        or has_unsupported_type
        or not _UNSUPPORTED_CODECS_AND_ENCODINGS.isdisjoint(
            _iter_codecs_and_encodings(file)
        )
    ):
        return None
    return [
        _StoredColumn(f.name.lower(), f.name, _ARROW_TO_SPARK_TYPES[str(f.type)])
        for f in fields
    ]


def _iter_codecs_and_encodings(file: pq.ParquetFile) -> Iterator[str]:
    for row_group in map(file.metadata.row_group, range(file.num_row_groups)):
        for chunk in map(row_group.column, range(row_group.num_columns)):
            yield from (chunk.compression, *chunk.encodings)


def _rewrite_for_spark(
    file: pq.ParquetFile, target_schema: Mapping[str, str]
) -> tuple[pa.Buffer, list[_StoredColumn]]:
    """Rewrite target columns with numbered names and supported types, one row group at a time."""
    file_schema = file.schema_arrow
    stored_columns = []
    fields = []
    indices = _declared_positions(file_schema, target_schema)
    for field in map(file_schema.field, indices):
        target_name, dtype = (
            field.name.lower(),
            _cast_to_supported_type(pa.chunked_array([], field.type)).type,
        )
        name = f"{target_name}_{sum(column.feeds == target_name for column in stored_columns):04d}"
        stored_columns.append(
            _StoredColumn(target_name, name, _ARROW_TO_SPARK_TYPES[str(dtype)])
        )
        fields.append((name, dtype))
    sink = pa.BufferOutputStream()
    with pq.ParquetWriter(sink, pa.schema(fields)) as writer:
        for row_group in map(file.read_row_group, range(file.num_row_groups)):
            columns = [
                _cast_to_supported_type(row_group.column(index)) for index in indices
            ]
            writer.write_table(pa.table(columns, schema=writer.schema))
    return sink.getvalue(), stored_columns


def _cast_to_supported_type(values: pa.ChunkedArray) -> pa.ChunkedArray:
    dtype = values.type
    if pa.types.is_timestamp(dtype):
        return pc.local_timestamp(values).cast(pa.timestamp("us"), safe=False)
    if pa.types.is_integer(dtype):
        return values.cast(pa.int64())
    if pa.types.is_floating(dtype):
        return values.cast(pa.float64())
    strings = values.cast(pa.string())
    return strings.cast(pa.float64()) if pa.types.is_decimal(dtype) else strings


def _read_schema_json(
    stored_columns: Sequence[_StoredColumn], target_schema: Mapping[str, str]
) -> str:
    """Return a file's read schema as JSON.

    A missing column is listed with its target name and type, since Spark reads it as nulls. Files
    that only omit or add columns therefore share the layout of conforming files.
    """
    present_names = {column.feeds for column in stored_columns}
    expected_columns = (
        _StoredColumn(name.lower(), name, dtype)
        for name, dtype in target_schema.items()
    )
    missing_columns = [
        column for column in expected_columns if column.feeds not in present_names
    ]
    return json.dumps(sorted([*stored_columns, *missing_columns]))


def _conform_column_sql(
    target_name: str, target_type: str, stored_columns: Sequence[_StoredColumn]
) -> str:
    """Build SQL that casts the first non-null value among a target column's stored columns."""

    def build_cast_sql(column: _StoredColumn) -> str:
        needs_rounding = (column.kind, target_type) == ("double", "bigint")
        expr = f"round({column.name})" if needs_rounding else column.name
        return f"try_cast({expr} AS {target_type})"

    *preferred, fallback = (
        column for column in stored_columns if column.feeds == target_name
    )
    expr = build_cast_sql(fallback)
    for column in reversed(preferred):
        expr = f"IF({column.name} IS NULL, {expr}, {build_cast_sql(column)})"
    return f"{expr} AS {target_name}"
