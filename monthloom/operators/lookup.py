"""Code validation against catalogue lookup tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthloom.sizing import broadcast_if_small


@dataclass(frozen=True)
class CodeList:
    """A list of integer codes in a catalogue, and the unknown member used for unmatched codes."""

    code_type: str
    unknown_member: int


def replace_unknown_codes(
    df: DataFrame, catalogue_df: DataFrame, code_lists: Mapping[str, CodeList]
) -> DataFrame:
    """Replace null and unlisted codes with the unknown member in each column of ``code_lists``.

    ``catalogue_df`` has the columns ``code_type`` and ``code_id``. Each column is checked with one
    existence join, so duplicate catalogue entries cannot duplicate rows.
    """
    lookup_df = broadcast_if_small(catalogue_df)
    replacements = {}
    for column, code_list in code_lists.items():
        valid_codes_df = lookup_df.filter(
            F.col("code_type") == code_list.code_type
        ).select("code_id")
        code = F.col(column)
        replacements[column] = F.when(code.isin(valid_codes_df), code).otherwise(
            code_list.unknown_member
        )
    return df.withColumns(replacements)
