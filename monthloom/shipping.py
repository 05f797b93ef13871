"""Distribute this library to the Python workers of an externally created SparkSession."""

from __future__ import annotations

from io import BytesIO
from pathlib import Path
from threading import Lock
from weakref import WeakSet
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from monthloom.sources.filesystem import Location
from monthloom.sources.scratch import new_scratch_folder

_ARCHIVE = "monthloom-sources.zip"
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_shipping_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the library's source files to all current and future executors, once per application."""
    package_dir = Path(__file__).parent
    with _shipping_lock:
        # If the library runs from an archive, it was already distributed via --py-files.
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        zip_buffer = BytesIO()
        with ZipFile(zip_buffer, "w", ZIP_DEFLATED) as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        folder = Location(spark, new_scratch_folder(spark, "library"))
        folder.create_file(_ARCHIVE, zip_buffer.getvalue())
        spark.sparkContext.addPyFile((folder / _ARCHIVE).uri)
        _shipped_contexts.add(spark.sparkContext)
