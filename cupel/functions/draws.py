"""Deterministic pseudo-random columns.

``rand(seed)`` depends on how the data is partitioned. Hashing the seed, label and row id produces
the same value on any cluster and across task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True, eq=False)
class RandomColumnGenerator:
    """Generate random columns keyed by ``row_id``. Different labels yield independent values."""

    row_id: Column
    seed: str

    def integer(self, label: str, low: int, high: int) -> Column:
        """Return a bigint sampled uniformly from ``[low, high]``."""
        row_hash = F.xxhash64(F.xxhash64(F.lit(f"{self.seed}/{label}")), self.row_id)
        return F.pmod(row_hash, F.lit(high - low + 1)) + low

    def amount(self, label: str, low: int, high: int) -> Column:
        """Return a double with two decimal places, sampled uniformly from ``[low, high]``."""
        return self.integer(label, low * 100, high * 100) / 100.0

    def choice(self, label: str, options: Sequence[str]) -> Column:
        """Return a string sampled uniformly from ``options``, which must not contain newlines."""
        options_array = F.split(F.lit("\n".join(options)), "\n")
        return F.get(
            options_array, self.integer(label, 0, len(options) - 1).cast("int")
        )
