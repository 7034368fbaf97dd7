"""Keyed permutations of small domains, implemented as column expressions.

This is an alternating Feistel network with modular addition (Black and Rogaway, 2002). It permutes
pairs of integers below two given domain sizes, so a format whose valid values map one-to-one onto
such pairs needs no cycle walking. The round function is keyed SHA-256.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.llm.expressions import bind_once, integer_divide
from tillworks.operators.frames import make_struct

_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A family of permutations (or their inverses) under one ``key``, selected by ``tweak``."""

    key: Column
    inverse: bool = False

    def pair(
        self, tweak: str, halves: Sequence[Column], sizes: Sequence[Column | int]
    ) -> Column:
        """Permute two integers, each below its size (at most 10^15), into ``left`` and ``right``."""
        left, right, left_size, right_size = (
            F.lit(x).cast("long") for x in (*halves, *sizes)
        )
        initial_state = make_struct(
            left=left, right=right, left_size=left_size, right_size=right_size
        )

        def apply_round(state: Column, round_idx: Column) -> Column:
            def update_half(target: str, source: str) -> Column:
                domain = (F.lit(tweak), state["left_size"], state["right_size"])
                digest = F.sha2(
                    F.concat_ws("|", self.key, *domain, round_idx, state[source]), 256
                )
                shift = F.conv(F.left(digest, F.lit(15)), 16, 10).cast("long")
                shifted = state[target] + (-shift if self.inverse else shift)
                return state.withField(target, F.pmod(shifted, state[f"{target}_size"]))

            is_even = round_idx % 2 == 0
            return F.when(is_even, update_half("left", "right")).otherwise(
                update_half("right", "left")
            )

        first_round, last_round = (_ROUNDS - 1, 0) if self.inverse else (0, _ROUNDS - 1)
        return F.aggregate(
            F.sequence(F.lit(first_round), F.lit(last_round)),
            initial_state,
            apply_round,
        )

    def numeral(self, tweak: str, digits: Column, radix: int = 10) -> Column:
        """Permute a numeral string, preserving its length (up to 30 digits, or 18 in base 36)."""

        def permute(numeral: Column) -> Column:
            midpoint = integer_divide(F.length(numeral), 2).cast("int")
            parts = F.left(numeral, midpoint), F.substr(numeral, midpoint + 1)
            widths = [F.length(part) for part in parts]
            halves = [F.conv(F.concat(F.lit("0"), part), radix, 10) for part in parts]
            sizes = [
                F.conv(F.rpad(F.lit("1"), width + 1, "0"), radix, 10)
                for width in widths
            ]

            def format_numeral(pair: Column) -> Column:
                numerals = (F.conv(pair[half], 10, radix) for half in ("left", "right"))
                return F.concat(
                    *(F.lpad(text, width, "0") for text, width in zip(numerals, widths))
                )

            return F.lower(bind_once(self.pair(tweak, halves, sizes), format_numeral))

        return bind_once(digits, permute)
