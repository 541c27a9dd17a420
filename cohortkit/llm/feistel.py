"""A keyed permutation of short sequences of bounded integers, using only native Spark expressions.

A value is a list of symbols, each with its own range, such as a digit, a letter or an IP address
octet. The two halves of the Feistel network are the symbols at even and odd indices. Each round
adds a keyed hash of one half to the symbols of the other, modulo their range sizes, so the
permutation is format-preserving and can be inverted with the key.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, as Spark lacks subexpression elimination in lambdas."""
    return F.transform(F.array(value), body)[0]


def symbol(value: Column, low: Column | int, high: Column | int) -> Column:
    """Build a symbol for an integer that is permuted within ``[low, high]``."""
    fields = {"offset": value - low, "low": F.lit(low), "size": F.lit(high) - low + 1}
    return F.struct(*(field.cast("long").alias(name) for name, field in fields.items()))


def symbol_within(value: Column, *ranges: tuple[int, int]) -> Column:
    """Build a symbol bounded by the first of ``ranges`` that contains ``value``."""
    return F.coalesce(
        *(F.when(value.between(*bounds), symbol(value, *bounds)) for bounds in ranges)
    )


@dataclass(frozen=True)
class Feistel:
    """The permutation defined by a secret key, or its inverse if ``inverse`` is set."""

    key: str
    inverse: bool = False

    def permute(self, symbols: Column, tweak: Column) -> Column:
        """Map symbols to their permuted integers. Each tweak selects an independent permutation."""
        round_indices = sorted(range(ROUNDS), reverse=self.inverse)
        return F.aggregate(
            F.lit(round_indices),
            symbols,
            lambda state, round_index: self._round(state, round_index, tweak),
            lambda state: F.transform(
                state, lambda sym: (sym["low"] + sym["offset"]).cast("int")
            ),
        )

    def _round(self, state: Column, round_index: Column, tweak: Column) -> Column:
        def is_active(index: Column) -> Column:
            return index % 2 == round_index % 2

        def shift_symbol(seed: Column, sym: Column, index: Column) -> Column:
            digest = F.sha2(F.concat_ws(":", seed, index), 256)
            shift = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
            offset = F.pmod(
                sym["offset"] + (-shift if self.inverse else shift), sym["size"]
            )
            return F.when(is_active(index), sym.withField("offset", offset)).otherwise(
                sym
            )

        inactive_half = F.filter(state["offset"], lambda _, index: ~is_active(index))
        parts = (F.lit(self.key), tweak, round_index, state["size"], inactive_half)
        seed_expr = F.sha2(
            F.concat_ws(":", *(part.cast("string") for part in parts)), 256
        )
        return let(
            seed_expr,
            lambda seed: F.transform(state, lambda sym, i: shift_symbol(seed, sym, i)),
        )
