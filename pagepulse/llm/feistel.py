"""Keyed permutations of small integer domains, using a Feistel network with cycle walking."""

import hashlib
import hmac
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A cipher with one permutation per ``tweak`` and domain size. Set ``inverse`` to decrypt with the same key."""

    key: bytes = field(repr=False)
    inverse: bool = False

    def number(self, value: int, domain_size: int, tweak: str) -> int:
        """Permute an integer within the range ``[0, domain_size)``."""
        modulus = math.isqrt(domain_size - 1) + 1
        byte_width = modulus.bit_length() // 8 + 1
        subkey = hmac.digest(
            self.key,
            tweak.encode() + b"\0" + domain_size.to_bytes(2 * byte_width),
            "sha256",
        )

        def round_function(round_index: int, half: int) -> int:
            return int.from_bytes(
                hashlib.shake_256(
                    subkey + bytes([round_index]) + half.to_bytes(byte_width)
                ).digest(byte_width + 8)
            )

        # Cycle walking: the network permutes [0, modulus ** 2), so reapply it until the value is back in the domain.
        while True:
            left, right = divmod(value, modulus)
            if self.inverse:
                for round_index in reversed(range(ROUNDS)):
                    left, right = (
                        right - round_function(round_index, left)
                    ) % modulus, left
            else:
                for round_index in range(ROUNDS):
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            value = left * modulus + right
            if value < domain_size:
                return value

    def choices(
        self, values: Sequence, domains: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute a sequence as one mixed-radix number. Each value must belong to its domain and stays within it."""
        encoded = 0
        for value, domain in zip(values, domains):
            encoded = encoded * len(domain) + domain.index(value)
        encoded = self.number(encoded, math.prod(map(len, domains)), tweak)
        permuted = []
        for domain in reversed(domains):
            encoded, index = divmod(encoded, len(domain))
            permuted.append(domain[index])
        return permuted[::-1]
