"""Fuzzy matching of strings at edit distance 1, without pairwise comparison.

Each string is expanded into *patterns* by replacing one character with a wildcard or inserting a
wildcard. Two distinct strings are one edit apart if and only if they share a pattern::

    CAIDA  ->  *AIDA  C*IDA  CA*DA ...  *CAIDA  C*AIDA ...
    CADA   ->  *ADA   C*DA   ...        CA*DA ...

The cost is therefore linear in the total string length, and the number of strings sharing a
pattern is bounded by the alphabet size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthloom.functions.keys import content_hash_key

BLOCK_LENGTH = 256


def find_one_edit_pairs(
    df: DataFrame, group_column: str, text_column: str, block_length: int = BLOCK_LENGTH
) -> DataFrame:
    """Return ``id`` pairs that connect all strings at edit distance 1 within each group.

    Strings sharing a pattern are linked only to their minimum id, which gives the same connected
    components as all pairs would. Patterns are hashed in blocks of ``block_length`` characters.
    Each block's prefix and suffix are hashed once for all its positions to keep long strings cheap.
    """
    blocks_df = (
        df.selectExpr(
            "id", group_column, text_column, "explode(array(0, 1)) AS inserted"
        )
        .selectExpr("*", f"length({text_column}) + inserted AS n_positions")
        .filter("n_positions > 0")
        .selectExpr(
            "*", f"explode(sequence(0, n_positions - 1, {block_length})) AS start"
        )
        .selectExpr(
            "*",
            f"left({text_column}, start) AS before",
            f"substring({text_column}, start + 1, {block_length} - inserted) AS inside",
            f"substring({text_column}, start + 1 + {block_length} - inserted) AS after",
        )
        .withColumn("surroundings", content_hash_key([group_column, "before", "after"]))
    )
    positions_sql = f"explode(sequence(0, least({block_length}, n_positions - start) - 1)) AS wildcard"
    patterns_df = (
        blocks_df.selectExpr("id", "surroundings", "inside", "inserted", positions_sql)
        .withColumn("head", F.expr("left(inside, wildcard)"))
        .withColumn("tail", F.expr("substring(inside, wildcard + 2 - inserted)"))
        .withColumn("pattern", content_hash_key(["surroundings", "head", "tail"]))
    )
    edges_df = patterns_df.selectExpr(
        "id", "min(id) OVER (PARTITION BY pattern) AS other_id"
    )
    return edges_df.filter("id != other_id")
