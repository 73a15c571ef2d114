"""A keyed permutation over an integer range of arbitrary size."""

from __future__ import annotations

import hashlib
import math

# Same number of Feistel rounds as the format-preserving cipher FF1.
_ROUNDS = 10


class FeistelPermutation:
    """Permutes ``range(size)``; a different ``key``, ``tweak`` or size gives an unrelated order.

    A value is split into two digits in the smallest base that covers the range. Each round adds a
    keyed hash of one digit to the other, and out-of-range results are re-encrypted (cycle walking;
    Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).
    """

    def __init__(self, key: bytes, tweak: str, size: int):
        self.size = size
        self._base = math.isqrt(size - 1) + 1
        self._width = self._base.bit_length() // 8 + 16
        context = f"{size:x}/{tweak}".encode()
        self._seed = hashlib.sha256(key).digest() + hashlib.sha256(context).digest()

    def encrypt(self, value: int) -> int:
        """Return the position of ``value`` in the permuted order."""
        while True:
            left, right = divmod(value, self._base)
            for round_index in range(_ROUNDS):
                left, right = (
                    right,
                    (left + self._noise(round_index, right)) % self._base,
                )
            if (value := left * self._base + right) < self.size:
                return value

    def decrypt(self, value: int) -> int:
        """Return the integer at position ``value`` in the permuted order."""
        while True:
            left, right = divmod(value, self._base)
            for round_index in reversed(range(_ROUNDS)):
                left, right = (
                    right - self._noise(round_index, left)
                ) % self._base, left
            if (value := left * self._base + right) < self.size:
                return value

    def move(self, value: int, offset: int) -> int:
        """Return the integer ``offset`` positions after ``value`` in the cyclic permuted order.

        An offset of 1 gives a permutation with no fixed points; an offset of -1 inverts it.
        """
        return self.decrypt((self.encrypt(value) + offset) % self.size)

    def _noise(self, round_index: int, digit: int) -> int:
        message = self._seed + bytes([round_index]) + digit.to_bytes(self._width)
        return int.from_bytes(hashlib.shake_256(message).digest(self._width))
