"""Parsing helpers for the inventory's string columns: keys, permissions, IP addresses and image references."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    count,
    left,
    length,
    lit,
    struct,
    substring,
    substring_index,
    translate,
    when,
    xxhash64,
)

READ_ONLY = "r--"
PERMISSIONS_PATTERN = r"\A[r-][w-][x-]\z"
_OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_PATTERN = rf"\A{_OCTET}(\.{_OCTET}){{3}}\z"


def row_key(key: Column | str) -> Column:
    """Format a key array for display. Names may contain the separator, so use the array as the join key."""
    return array_join(key, "|")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only. `lower` would also convert homoglyphs such as the Kelvin sign."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def can_read() -> Column:
    """Return whether a mount's permissions allow reading."""
    return substring("permissions", 1, 1) == "r"


def can_write() -> Column:
    """Return whether a mount's permissions allow writing."""
    return substring("permissions", 2, 1) == "w"


def parse_image_reference(image: Column | str) -> tuple[Column, Column]:
    """Parse `[registry[:port]/]path[:tag][@digest]` into repository and tag. The tag defaults to `latest`."""
    name = substring_index(image, "@", 1)
    has_tag = substring_index(name, "/", -1).contains(":")
    tag = substring_index(name, ":", -1)
    repository = left(name, length(name) - length(tag) - 1)
    return when(has_tag, repository).otherwise(name), when(has_tag, tag).otherwise(
        "latest"
    )


def set_fingerprint(*columns: Column | str) -> Column:
    """Aggregate a group of distinct members into a count and an order-independent 128-bit hash.

    The fingerprint allows sets to be compared for equality without collecting their members.
    """
    salts = {"low": 1, "high": 2}
    hashes = [
        bit_xor(xxhash64(lit(salt), *columns)).alias(name)
        for name, salt in salts.items()
    ]
    return struct(count("*").alias("size"), *hashes)
