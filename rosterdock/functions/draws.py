"""Deterministic pseudo-random values and generated codes.

Every value is derived from a hash of a seed and key columns, so it is stable across partitionings and
task retries. ``rand(seed)`` guarantees neither.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterdock.functions.dates import add_days


def draw(seed: int, salt: str, *keys: Column | str) -> Column:
    """Hash ``keys`` to 64 pseudo-random bits. Different salts give independent values."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), *keys)


def leading_bits(bits: Column, num_bits: int) -> Column:
    """Return the ``num_bits`` most significant bits of a 64-bit value, as a coarser key that preserves sort order."""
    return F.shiftright(bits, 64 - num_bits)


def random_integer(
    low: Column | int, high: Column | int, random_bits: Column
) -> Column:
    """Map the result of ``draw`` to a uniform integer between ``low`` and ``high``, inclusive."""
    return F.pmod(random_bits, F.lit(high - low + 1)) + low


def random_date(start: Column, end: Column, random_bits: Column) -> Column:
    """Return a uniform random date between ``start`` and ``end``, inclusive, or null if the range is empty."""
    return F.when(
        start <= end,
        add_days(start, random_integer(0, F.datediff(end, start), random_bits)),
    )


def random_code(prefix: str, low: int, high: int, random_bits: Column) -> Column:
    """Return ``prefix`` followed by a uniform random integer from ``low`` to ``high``. Codes may collide."""
    return F.concat(
        F.lit(prefix), random_integer(low, high, random_bits).cast("string")
    )


def sequence_code(number: Column, prefix: str, width: int = 0) -> Column:
    """Return ``prefix`` followed by ``number``, zero-padded to at least ``width`` digits and never truncated."""
    digits = number.cast("string")
    return F.concat(
        F.lit(prefix), F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), "0")
    )


def permute_digits(number: Column, num_digits: int, seed: int) -> Column:
    """Map the numbers below ``10 ** num_digits`` one-to-one onto pseudo-random strings of ``num_digits`` digits.

    This is a Feistel network on the two decimal halves: each round adds a hash of one half to the other,
    which is invertible, so distinct inputs never collide.
    """
    low_modulus = 10 ** (num_digits // 2)
    high_modulus = 10**num_digits // low_modulus

    def apply_round(halves: Column, round_number: Column) -> Column:
        high = halves["high"] + random_integer(
            0, high_modulus - 1, draw(seed, "high", round_number, halves["low"])
        )
        low = halves["low"] + random_integer(
            0, low_modulus - 1, draw(seed, "low", round_number, high % high_modulus)
        )
        return F.struct(
            (high % high_modulus).alias("high"), (low % low_modulus).alias("low")
        )

    number = number.cast("long")
    initial = F.struct(
        F.floor(number / low_modulus).alias("high"), (number % low_modulus).alias("low")
    )
    permuted = F.aggregate(
        F.sequence(F.lit(1), F.lit(3)),
        initial,
        apply_round,
        lambda acc: acc["high"] * low_modulus + acc["low"],
    )
    return sequence_code(permuted, "", num_digits)
