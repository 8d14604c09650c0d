"""Message key expressions. Keys are compared as bytes and decoded only for display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, make_valid_utf8, substr, when


def decode_utf8(column_name: str) -> Column:
    """Decode a binary column as UTF-8, keeping its name and replacing invalid bytes with U+FFFD."""
    return make_valid_utf8(col(column_name).cast("string")).alias(column_name)


def record_key(record_id: Column, prefix: str) -> Column:
    """Build a deterministic message key from a record id, so replays reuse the same key."""
    return concat(lit(prefix), record_id.cast("string")).cast("binary")


def parse_record_id(key: Column, prefix: str) -> Column:
    """Return a key's record id, or null if ``record_key`` could not have produced the key."""
    candidate = substr(key.cast("string"), lit(len(prefix) + 1)).try_cast("bigint")
    return when(record_key(candidate, prefix) == key, candidate)
