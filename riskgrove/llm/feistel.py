"""A keyed, format-preserving permutation as a column expression."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat_ws,
    conv,
    length,
    lit,
    pmod,
    position,
    regexp_extract_all,
    sha2,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from riskgrove.functions.arrays import let

ROUNDS = 10


class FeistelCipher:
    """An alternating Feistel network over a mixed-radix array of symbols.

    Each round adds a SHA-256 keystream to half of the symbols, modulo their radices. The keystream
    is derived from the key, a tweak, the round number and the other half. Every round is
    invertible, so distinct inputs never collide, and ``FeistelCipher(key, undo=True)`` decrypts.
    """

    def __init__(self, key: str, undo: bool = False):
        if not key:
            raise ValueError("the key must not be empty")
        self._key = lit(hashlib.sha256(key.encode()).hexdigest())
        self._rounds = lit(list(range(ROUNDS))[:: -1 if undo else 1])
        self._sign = -1 if undo else 1

    def symbols(self, values: Column, radices: Column, tweak: Column) -> Column:
        """Encrypt or decrypt an array of at least two integers, each in ``[0, radix)``."""

        def apply_rounds(params: Column) -> Column:
            def apply_round(state: Column, round_idx: Column) -> Column:
                fixed_half = F.filter(state, lambda _, i: (i + round_idx) % 2 == 0)
                seed = concat_ws(
                    ":", params["key"], round_idx, fixed_half.cast("array<string>")
                )

                def shift_symbol(digest: Column, value: Column, i: Column) -> Column:
                    keystream = substring(sha2(concat_ws(":", digest, i), 256), 1, 12)
                    offset = self._sign * conv(keystream, 16, 10).cast("bigint")
                    shifted = pmod(value + offset, params["radices"][i]).cast("int")
                    return when((i + round_idx) % 2 == 1, shifted).otherwise(value)

                return let(
                    sha2(seed, 256),
                    lambda digest: transform(
                        state, lambda value, i: shift_symbol(digest, value, i)
                    ),
                )

            return aggregate(self._rounds, values.cast("array<int>"), apply_round)

        derived_key = sha2(
            concat_ws(":", self._key, tweak, radices.cast("array<string>")), 256
        )
        return let(
            struct(derived_key.alias("key"), radices.alias("radices")), apply_rounds
        )

    def characters(
        self, text: Column, alphabets: Sequence[str], tweak: Column
    ) -> Column:
        """Encrypt or decrypt a string, keeping each character within its alphabet.

        Every character must belong to one of ``alphabets``.
        """

        def find_alphabet(char: Column) -> Column:
            return F.filter(
                lit(list(alphabets)), lambda alphabet: alphabet.contains(char)
            )[0]

        def permute(chars: Column) -> Column:
            char_alphabets = transform(chars, find_alphabet)
            values = zip_with(
                char_alphabets,
                chars,
                lambda alphabet, char: position(char, alphabet) - 1,
            )
            radices = transform(char_alphabets, lambda alphabet: length(alphabet))
            permuted = self.symbols(values, radices, tweak)
            output_chars = zip_with(
                char_alphabets,
                permuted,
                lambda alphabet, i: substring(alphabet, i + 1, 1),
            )
            return array_join(output_chars, "")

        return let(regexp_extract_all(text, lit("."), 0), permute)
