"""A keyed permutation of mixed-radix numbers as a Spark expression: an alternating Feistel network over SHA-256."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from crowdtab.functions.expressions import bind

_ROUNDS = 10


def make_symbol(value: Column, min_value: Column | int, radix: Column | int) -> Column:
    """Build the struct for one mixed-radix digit, whose ``value`` must stay in ``[min_value, min_value + radix)``."""
    fields = {
        "digit": value - min_value,
        "lowest": F.lit(min_value),
        "radix": F.lit(radix),
    }
    return F.struct(
        *(column.cast("bigint").alias(name) for name, column in fields.items())
    )


def permute(symbols: Column, key: str, tweak: Column, inverse: bool = False) -> Column:
    """Map an array of :func:`make_symbol` structs to new values under ``key`` and ``tweak``, each within its own range.

    The even and odd positions form the two halves. Each round adds a keyed hash of one half to the other, digit by
    digit and modulo the radix, so every result is in range without cycle walking.
    """
    key_digest = F.lit(hashlib.sha256(key.encode()).hexdigest())
    rounds = F.lit(sorted(range(_ROUNDS), reverse=inverse))

    def apply_network(symbol_array: Column) -> Column:
        def apply_round(digits: Column, round_idx: Column) -> Column:
            fixed_half = F.filter(digits, lambda _, pos: pos % 2 != round_idx % 2)
            hash_input = F.concat_ws(
                "|",
                key_digest,
                tweak,
                round_idx,
                symbol_array["radix"].cast("string"),
                fixed_half.cast("string"),
            )

            def shift_digit(seed: Column, digit: Column, pos: Column) -> Column:
                pad = F.conv(
                    F.substring(F.sha2(F.concat_ws("|", seed, pos), 256), 1, 15), 16, 10
                ).cast("bigint")
                shifted = F.pmod(
                    digit - pad if inverse else digit + pad, symbol_array[pos]["radix"]
                )
                return F.when(pos % 2 == round_idx % 2, shifted).otherwise(digit)

            return bind(
                F.sha2(hash_input, 256),
                lambda seed: F.transform(
                    digits, lambda d, pos: shift_digit(seed, d, pos)
                ),
            )

        digits = F.aggregate(rounds, symbol_array["digit"], apply_round)
        return F.zip_with(
            digits, symbol_array["lowest"], lambda digit, min_value: digit + min_value
        )

    return bind(symbols, apply_network)
