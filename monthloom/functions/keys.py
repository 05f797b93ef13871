"""Surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_key(*columns: str) -> Column:
    """Return the hex MD5 of the columns joined by ``|``, reproducible in any SQL engine.

    The columns must not contain nulls.
    """
    return F.md5(F.concat_ws("|", *columns))


def content_hash_key(columns: Sequence[str]) -> Column:
    """Return a 128-bit hex hash of a row's content that is stable across runs and never null.

    Two xxHash64 digests with different seeds hash the values in binary form, which is several
    times cheaper than casting them to strings for MD5. xxHash64 skips nulls, so the null mask
    is hashed too; otherwise (null, 5) and (5, null) would collide.
    """
    hash_args = ", ".join([*columns, *(f"isnull({column})" for column in columns)])
    digests = [f"lpad(hex(xxhash64({seed}, {hash_args})), 16, '0')" for seed in (1, 2)]
    return F.expr(f"concat({', '.join(digests)})")
