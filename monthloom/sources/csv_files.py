"""Read semicolon-delimited files of unknown encoding, with stable row numbers.

Spark's CSV source cannot detect an encoding per file, number records, or split a file with
multiline quoted fields. Files are therefore landed as chunks of a few megabytes, split on record
boundaries. Spark then profiles and decodes the chunks independently, numbers their records and
parses each with ``from_csv``, so a large file is processed with one task per chunk.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthloom.sizing import broadcast_if_small
from monthloom.sources.filesystem import Location
from monthloom.sources.landing import for_each_file, safe_file_name, write_file
from monthloom.sources.schemas import to_ddl
from monthloom.sources.scratch import materialize

# Supported encodings, in detection order.
ENCODINGS = ("utf-8-sig", "cp1252", "latin-1")
CHUNK_BYTES = 4 * 1024 * 1024

_DIALECT = {"sep": ";", "escape": '"'}

# CP1252 differs from Latin-1 only in bytes 0x80-0x9F: most are remapped, the rest are undefined.
_CP1252 = {
    chr(byte): bytes([byte]).decode("cp1252", "ignore") for byte in range(0x80, 0xA0)
}
_CP1252_DEFINED = {latin1_char: char for latin1_char, char in _CP1252.items() if char}
_CP1252_UNDEFINED = "".join(
    latin1_char for latin1_char, char in _CP1252.items() if not char
)

# Delimiters are ASCII in all three encodings, so these patterns apply to bytes and to text.
# A double quote opens a quoted field only at the start of a field.
_QUOTED = r'(?<![^;\n])"(?:[^"]++|"")*+"'
_NONBLANK_LINE_START = r"(?<![^\n])(?![ \t]*+(?:\r?\n|\z))"
_LINE = _NONBLANK_LINE_START + r"[^\n]++"
_RECORD = _NONBLANK_LINE_START + rf'(?:[^"\r\n]++|{_QUOTED}|"|\r(?!\n))++'
_TERMINATED_RECORDS = rf'(?:(?:[^"\n]++|{_QUOTED}|(?<=[^;\n])")*+\n)*+'


@dataclass(frozen=True)
class LandedCsv:
    """Chunked CSV files in a shared folder; ``pieces`` maps each chunk to its file and position."""

    pieces: DataFrame
    key: str
    folder: str

    @property
    def files(self) -> DataFrame:
        """Return each file's size, encoding, line and record counts, and whether they match."""
        file_stats = self.pieces.filter("piece = 0").drop(
            "landed_as", "piece", "records_before"
        )
        return file_stats.withColumn("complete", F.expr("rows_in_file = rows_parsed"))

    def only(self, selected_files: DataFrame) -> LandedCsv:
        """Inner join ``selected_files`` by key, adding its columns; files appear once per match."""
        path = f"{self.folder}/chosen-{uuid4().hex}"
        return replace(
            self, pieces=materialize(self.pieces.join(selected_files, self.key), path)
        )

    def records(self, columns: Sequence[str], *lineage_columns: str) -> DataFrame:
        """Parse data records into ``lineage_columns``, row number, encoding and ``columns``.

        Lineage columns come from ``files``. Fields map to ``columns`` by position; missing and
        empty fields become null, and extra fields are dropped. Each file's first record is always
        skipped as the header.
        """
        text = F.expr(
            "IF(source_encoding = 'utf-8-sig', string(content), decode(content, 'ISO-8859-1'))"
        )
        records = F.posexplode(F.regexp_extract_all(text, F.lit(_RECORD), 0))
        fields = F.from_csv(
            "record", to_ddl(dict.fromkeys(columns, "string")), _DIALECT
        )
        return (
            _read_chunks(self.pieces, self.folder)
            .select(
                *lineage_columns,
                "source_encoding",
                "records_before",
                records.alias("place", "record"),
            )
            .withColumn("source_row_number", F.expr("records_before + place"))
            .filter("source_row_number > 0")
            .withColumn("record", _decode_cp1252("record"))
            .withColumn("fields", fields)
            .select(
                *lineage_columns, "source_row_number", "source_encoding", "fields.*"
            )
        )


def land_csv(
    files: DataFrame, folder: str, piece_bytes: int = CHUNK_BYTES
) -> LandedCsv:
    """Land ``files`` as chunks in a new shared folder and compute per-file statistics.

    ``files`` must have its key as the first column and its content in ``file_bytes``.
    """
    key_column, folder = files.columns[0], Location(files.sparkSession, folder).uri

    def write_chunks(file_key: str, content: pa.Buffer) -> Iterator[dict]:
        for index, chunk in enumerate(
            split_on_record_boundaries(content.to_pybytes(), piece_bytes)
        ):
            chunk_name = f"{safe_file_name(file_key)}-{index}.csv"
            write_file(f"{folder}/pieces", chunk_name, chunk)
            yield {"n_bytes": content.size, "piece": index, "landed_as": chunk_name}

    manifest = for_each_file(
        files, write_chunks, "n_bytes bigint, piece int, landed_as string"
    )
    chunks = _read_chunks(materialize(manifest, f"{folder}/landed"), folder)
    return LandedCsv(
        materialize(_compute_file_stats(chunks, key_column), f"{folder}/measured"),
        key_column,
        folder,
    )


def split_on_record_boundaries(
    content: bytes, piece_bytes: int
) -> Iterator[memoryview]:
    """Strip the UTF-8 BOM and split the content into chunks that end on record boundaries.

    An empty file becomes one blank line, because Spark skips zero-byte files.
    """
    remaining = memoryview(content.removeprefix(codecs.BOM_UTF8) or b"\n")
    records_pattern = re.compile(_TERMINATED_RECORDS.encode())
    scan_bytes = piece_bytes
    while len(remaining) > scan_bytes:
        end = records_pattern.match(remaining[:scan_bytes]).end()
        if end:
            yield remaining[:end]
        remaining = remaining[end:]
        scan_bytes = piece_bytes if end else 2 * scan_bytes
    yield remaining


def _read_chunks(manifest: DataFrame, folder: str) -> DataFrame:
    """Read each chunk's bytes and join them to ``manifest`` as ``content``."""
    spark = manifest.sparkSession
    chunk_files = spark.read.format("binaryFile").load(
        Location(spark, f"{folder}/pieces").make().uri
    )
    chunk_contents = chunk_files.selectExpr(
        "_metadata.file_name AS landed_as", "content"
    )
    return chunk_contents.join(broadcast_if_small(manifest), "landed_as")


def _compute_file_stats(chunks: DataFrame, key_column: str) -> DataFrame:
    """Compute each file's encoding and row counts, and each chunk's record offset."""
    latin1_text = F.decode("content", "ISO-8859-1")
    chunk_stats = chunks.withColumns(
        {
            "is_utf8": F.expr("is_valid_utf8(string(content))"),
            "is_cp1252": ~F.rlike(latin1_text, F.lit(f"[{_CP1252_UNDEFINED}]")),
            "lines": F.regexp_count(latin1_text, F.lit(_LINE)),
            "records": F.regexp_count(latin1_text, F.lit(_RECORD)),
        }
    )
    file_window = Window.partitionBy(key_column)
    preceding_window = file_window.orderBy("piece").rowsBetween(
        Window.unboundedPreceding, -1
    )
    utf8, cp1252, latin1 = ENCODINGS
    return chunk_stats.withColumns(
        {
            "source_encoding": F.when(F.bool_and("is_utf8").over(file_window), utf8)
            .when(F.bool_and("is_cp1252").over(file_window), cp1252)
            .otherwise(latin1),
            "rows_in_file": F.sum("lines").over(file_window) - 1,
            "rows_parsed": F.greatest(F.sum("records").over(file_window) - 1, F.lit(0)),
            "records_before": F.coalesce(
                F.sum("records").over(preceding_window), F.lit(0)
            ),
        }
    ).drop("content", "is_utf8", "is_cp1252", "lines", "records")


def _decode_cp1252(column: str) -> Column:
    """Remap bytes 0x80-0x9F in CP1252 records, which Spark can only decode as Latin-1."""
    needs_remap = F.expr(
        rf"source_encoding = 'cp1252' AND {column} RLIKE r'[\x80-\x9F]'"
    )
    remapped = F.translate(
        column, "".join(_CP1252_DEFINED), "".join(_CP1252_DEFINED.values())
    )
    return F.coalesce(F.when(needs_remap, remapped), column)
