"""A keyed permutation of mixed-radix digits, implemented as column expressions.

This is an alternating Feistel network based on Bellare et al., "Format-preserving encryption"
(2009). The halves are the digits at even and at odd positions. Each round adds a keyed SHA-256 hash
of one half to the other, digit by digit and modulo each digit's radix, so the result always has the
format of the input. It is meant for pseudonymisation and is not a certified cipher.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    conv,
    lit,
    pmod,
    raise_error,
    reverse,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    when,
)

from dialgraph.llm.rows import let

ROUNDS = 10
# Iteration limit for both the outer and the inner cycle-walking loop. The probability of never
# reaching a property that one in fifty values has is below 1e-17.
_DOMAIN_EXPANSION = 45


@dataclass(frozen=True)
class FeistelPermutation:
    """A permutation determined by ``key``. Set ``inverse`` to apply the inverse permutation."""

    key: str = field(repr=False)
    inverse: bool = False

    def permute(self, digits: Column, radices: Column, tweak: Column) -> Column:
        """Permute an array of digits, each below its radix. Every tweak has its own permutation."""
        secret = lit(hashlib.sha256(self.key.encode()).hexdigest())
        rounds = sequence(lit(0), lit(ROUNDS - 1))
        sign = -1 if self.inverse else 1

        def apply_round(state: Column, round_index: Column) -> Column:
            def is_in_target_half(index: Column) -> Column:
                return index % 2 == round_index % 2

            def add_offsets(seed: Column) -> Column:
                def shift_digit(digit: Column, index: Column) -> Column:
                    digest = sha2(concat_ws("|", seed, index), 256)
                    offset = conv(substring(digest, 1, 15), 16, 10).cast("long")
                    shifted = pmod(digit + sign * offset, radices[index])
                    return when(is_in_target_half(index), shifted).otherwise(digit)

                return transform(state, shift_digit)

            source_half = F.filter(
                state, lambda _, index: ~is_in_target_half(index)
            ).cast("string")
            parts = (secret, tweak, round_index, radices.cast("string"), source_half)
            return let(sha2(concat_ws("|", *parts), 256), add_offsets)

        round_order = reverse(rounds) if self.inverse else rounds
        return aggregate(round_order, digits.cast("ARRAY<BIGINT>"), apply_round)

    def permute_keeping(
        self,
        invariant: Callable[[Column], Column],
        digits: Column,
        radices: Column,
        tweak: Column,
    ) -> Column:
        """Permute ``digits``, preserving the value of ``invariant``, which may always be null.

        Uses cycle walking (Black and Rogaway, 2002): repeat ``permute`` until the value matches.
        """

        def cycle_walk(expected: Column) -> Column:
            def build_state(candidate: Column) -> Column:
                return struct(
                    candidate.alias("digits"),
                    invariant(candidate).eqNullSafe(expected).alias("is_done"),
                )

            def step(state: Column) -> Column:
                return let(self.permute(state["digits"], radices, tweak), build_state)

            def get_digits_or_raise(state: Column) -> Column:
                failure = raise_error("a format's trait is too rare to be kept")
                return when(state["is_done"], state["digits"]).otherwise(failure)

            initial_digits = digits.cast("ARRAY<BIGINT>").alias("digits")
            start = struct(initial_digits, lit(False).alias("is_done"))
            times = when(expected.isNull(), 1).otherwise(_DOMAIN_EXPANSION)
            # F.aggregate cannot exit early, but an outer aggregate can skip entire inner loops.
            inner_loop = partial(_iterate_until_done, step, times)
            return let(
                _iterate_until_done(inner_loop, times, start), get_digits_or_raise
            )

        return let(invariant(digits), cycle_walk)


def _iterate_until_done(
    step: Callable[[Column], Column], times: Column, start: Column
) -> Column:
    def step_unless_done(state: Column, _: Column) -> Column:
        return when(state["is_done"], state).otherwise(step(state))

    return aggregate(sequence(lit(1), times), start, step_unless_done)
