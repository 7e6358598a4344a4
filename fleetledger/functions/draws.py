"""Deterministic pseudo-random column expressions.

`rand(seed)` depends on partitioning. These expressions instead hash a seed, a label and the row's
`attempt` number, so the values are reproducible across clusters and task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    get,
    lit,
    md5,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

# Vocabulary for synthetic file paths.
FOLDER_NAMES = tuple(
    "app archive backup cache conf data export home import jobs lib logs "
    "media models opt queue reports run share spool srv state tmp var".split()
)
FILE_NAMES = tuple(
    "audit batch dump events index journal ledger manifest notes records".split()
)
FILE_EXTENSIONS = ("csv", "json", "log", "md", "txt")


@dataclass(frozen=True)
class RandomDraws:
    """Seeded value generator for the rows of one `subject`. Draws are independent across subjects and labels."""

    seed: int
    subject: str

    def bits(self, label: str) -> Column:
        """Generate a uniformly distributed 64-bit integer."""
        return xxhash64("attempt", lit(f"{self.seed}/{self.subject}/{label}"))

    def integer(self, label: str, low: int, high: int) -> Column:
        """Generate an integer between `low` and `high`, inclusive."""
        return (pmod(self.bits(label), lit(high - low + 1)) + low).cast("int")

    def choice(self, label: str, values: Sequence[str]) -> Column:
        return get(lit(list(values)), self.integer(label, 0, len(values) - 1))

    def ipv4(self, label: str) -> Column:
        """Generate a unicast IPv4 address in dotted-decimal notation."""
        bits = self.bits(label)
        octets = [shiftright(bits, shift).bitwiseAND(255) for shift in (0, 8, 16)]
        return concat_ws(".", self.integer(f"{label}/network", 1, 223), *octets)

    def file_path(self, label: str) -> Column:
        """Generate an absolute path with three directories and a file name."""
        folders = [self.choice(f"{label}/{level}", FOLDER_NAMES) for level in range(3)]
        name_parts = self.choice(f"{label}/name", FILE_NAMES), self.choice(
            f"{label}/type", FILE_EXTENSIONS
        )
        return concat_ws("/", lit(""), *folders, concat_ws(".", *name_parts))

    def token(self, label: str) -> Column:
        """Generate a 32-digit hex token, long enough to avoid name collisions at any table size."""
        return md5(
            concat_ws("/", lit(f"{self.seed}/{self.subject}/{label}"), "attempt")
        )

    def uuid(self, label: str) -> Column:
        token = self.token(label)
        groups = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))
        return concat_ws(
            "-", *(substring(token, start, length) for start, length in groups)
        )
