"""Keyed permutations of any finite set, using a Feistel network with cycle walking (Black and Rogaway, 2002)."""

import hashlib
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

_ROUNDS = 10


@dataclass(frozen=True)
class FeistelPermutation:
    """A family of permutations keyed by ``secret``. Set ``direction`` to -1 for the inverse permutations."""

    secret: bytes = field(repr=False)
    direction: int = 1

    def _encipher(self, domain: str, size: int, value: int, rounds: range) -> int:
        """Apply the Feistel rounds modulo ceil(sqrt(``size``)), cycle walking until the result is below ``size``."""
        modulus = math.isqrt(size - 1) + 1
        keyed_hash = hashlib.shake_256(
            hashlib.sha256(self.secret).digest() + f"{domain}:{size:x}".encode()
        )
        while True:
            halves = list(divmod(value, modulus))
            for round_no in rounds:
                round_hash = keyed_hash.copy()
                round_hash.update(f":{round_no}:{halves[1 - round_no % 2]:x}".encode())
                round_output = int.from_bytes(
                    round_hash.digest(modulus.bit_length() // 8 + 16)
                )
                halves[round_no % 2] = (
                    halves[round_no % 2] + rounds.step * round_output
                ) % modulus
            value = halves[0] * modulus + halves[1]
            if value < size:
                return value

    def number(self, domain: str, size: int, value: int) -> int:
        """Map ``value`` to a different integer below ``size``. Each ``domain`` has its own permutation.

        The network defines a secret cyclic order, and each value maps to its successor in that order. A plain
        cipher would map about one value in ``size`` to itself; this construction has no fixed points.
        """
        position = self._encipher(domain, size, value, range(_ROUNDS))
        return self._encipher(
            domain, size, (position + self.direction) % size, range(_ROUNDS)[::-1]
        )

    def choices(
        self,
        domain: str,
        alphabets: Sequence[Sequence],
        symbols: Sequence,
        is_valid: Callable[[list], bool] = lambda _: True,
    ) -> list:
        """Map ``symbols`` to another valid sequence with one symbol from each alphabet. The input must be valid."""
        size, value = math.prod(map(len, alphabets)), 0
        for alphabet, symbol in zip(alphabets, symbols):
            value = value * len(alphabet) + alphabet.index(symbol)
        while True:
            quotient = value = self.number(domain, size, value)
            candidate = []
            for alphabet in reversed(alphabets):
                quotient, index = divmod(quotient, len(alphabet))
                candidate.insert(0, alphabet[index])
            if is_valid(candidate):
                return candidate
