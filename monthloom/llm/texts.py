"""Helpers for running Python UDFs over full texts, with memory use independent of corpus size."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from weakref import WeakMethod

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from monthloom.shipping import ship_library

CHUNK_BYTES = 1 << 20

_ARROW_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 << 20
_WHITESPACE_PATTERN = re.compile(rb"\s")


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def utf8_bytes(column: str = "text") -> Column:
    """Encode the column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary")


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to executors and cap the Arrow batch size unless already configured."""
    ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_CONF, _ARROW_BATCH_BYTES)


def apply_arrow_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    column: Column,
) -> Column:
    """Apply ``func`` to ``column`` as a UDF, one Arrow batch at a time."""

    @F.arrow_udf(result_type)
    def process_batch(values: pa.Array) -> pa.Array:
        return func(values)

    prepare_workers(spark)
    return process_batch(column)


def pieces(text: bytes) -> Iterator[bytes]:
    """Yield the full text in chunks of about ``CHUNK_BYTES``, splitting only at whitespace."""
    start = 0
    while boundary := _WHITESPACE_PATTERN.search(text, start + CHUNK_BYTES):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class WordCache(dict):
    """Memoizes a bound method's results for short words, using at most about 100 MB.

    When full, the cache evicts the newer half, because frequent words tend to be inserted first.
    """

    CAPACITY = 650_000
    LONGEST_WORD = 40

    def __init__(self, compute: Callable) -> None:
        super().__init__()
        # Avoid a reference cycle, so memory is freed as soon as a worker drops the cache's owner.
        self._compute = WeakMethod(compute)

    def __reduce__(self) -> tuple:
        """Pickle without the entries, so that executors start with an empty cache."""
        return WordCache, (self._compute(),)

    def __missing__(self, word: str | bytes) -> bytes:
        value = self._compute()(word)
        if len(word) <= self.LONGEST_WORD:
            if len(self) >= self.CAPACITY:
                for _ in range(self.CAPACITY // 2):
                    self.popitem()
            self[word] = value
        return value
