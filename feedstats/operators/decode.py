"""Decode topic messages into the stored column names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedstats import schemas
from feedstats.functions.codec import decode_fields


def expand_record(df: DataFrame, struct_col: str) -> DataFrame:
    """Expand a struct column into top-level columns, keeping the others."""
    others = [c for c in df.columns if c != struct_col]
    return df.select(*others, f"{struct_col}.*")


def rename_columns(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename wire fields to their stored names (isRetweet -> is_retweeted, ...)."""
    return df.withColumnsRenamed(mapping or schemas.WIRE_TO_STORED)


def decode_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per message: ``seq`` (and any ``keep`` columns) plus the ten
    stored columns parsed from its JSON value.

    Parsing happens once per message; downstream branches should select from
    the result rather than parse again.
    """
    keep = ["seq"] + [c for c in (keep or []) if c != "seq"]
    return rename_columns(decode_fields(messages, keep))
