"""Deterministic random numbers derived from a seed and a row's key columns.

``F.rand`` depends on partitioning, so its values can change on a task retry or on another
cluster. Hashing the keys gives the same value every time a row is computed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
MANTISSA_BITS = 53


@dataclass(frozen=True)
class SeededRandom:
    """Random value generator for rows identified by ``keys``. Different salts give independent values."""

    seed: int
    keys: tuple[str, ...]

    def _bits(self, salt: str) -> Column:
        return F.xxhash64(F.lit(f"{self.seed}/{salt}"), *self.keys)

    def index(self, salt: str, size: int) -> Column:
        """Return a uniform random integer from 1 to ``size`` inclusive."""
        return F.pmod(self._bits(salt), F.lit(max(size, 1))) + 1

    def uniform(self, salt: str) -> Column:
        """Return a uniform random value in [0, 1)."""
        return F.shiftrightunsigned(self._bits(salt), 64 - MANTISSA_BITS) / float(
            2**MANTISSA_BITS
        )

    def normal(self, salt: str) -> Column:
        """Return a standard normal value using the Box-Muller transform."""
        radius = F.sqrt(F.log1p(-self.uniform(f"{salt}/radius")) * -2)
        return radius * F.cos(self.uniform(f"{salt}/angle") * math.tau)
