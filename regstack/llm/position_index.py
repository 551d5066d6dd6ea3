"""Find words one edit apart with bitsets over a vocabulary, many words at a time.

For every position and letter, one bit per word says whether the word has that
letter there.  Reading a query letter by letter, a few ANDs and ORs on whole
machine words keep the set of words without an error so far, and the three sets
of words with one error: a letter replaced (same position), one more letter in
the word (position moved on), or one letter fewer (position moved back).
"""

from __future__ import annotations

import numpy as np


def _packed(flags: np.ndarray) -> np.ndarray:
    """Rows of flags as rows of 64-bit words."""
    out = np.zeros((len(flags), -(-flags.shape[1] // 64) * 8), np.uint8)
    bits = np.packbits(flags, axis=1, bitorder="little")
    out[:, : bits.shape[1]] = bits
    return out.view(np.uint64)


class PositionIndex:
    """Bitsets of words of similar length.  ``letters`` has a word a row, one byte a letter, and zeros behind it."""

    def __init__(self, letters: np.ndarray, length: np.ndarray) -> None:
        self._letters, self._length = letters, length
        self._known = np.unique(letters)
        self._known = self._known[self._known > 0]
        self._code = np.full(256, len(self._known))
        self._code[self._known] = np.arange(len(self._known))

    def _having(self, position: int) -> np.ndarray:
        """For each letter, and last for unknown ones, the words that have it at a position."""
        flags = np.zeros((len(self._known) + 1, len(self._letters)), bool)
        if 0 <= position < self._letters.shape[1]:
            flags[:-1] = self._letters[:, position] == self._known[:, None]
        return _packed(flags)

    def one_edit_away(self, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a word that differ by one edit.  Queries are words of the index, by number, of one length."""
        size = int(self._length[number[0]])
        queries = self._letters[number, :size]
        same = np.tile(_packed(np.ones((1, len(self._letters)), bool)), (len(queries), 1))
        same[np.arange(len(number)), number // 64] &= ~(np.uint64(1) << (number % 64).astype(np.uint64))
        replaced, longer, shorter = (np.zeros_like(same) for _ in range(3))
        behind, here, ahead = self._having(-1), self._having(0), self._having(1)
        for i in range(size):
            code = self._code[queries[:, i]]
            match = here[code]
            longer = (longer | same) & ahead[code]
            shorter = shorter & behind[code] | same
            replaced = replaced & match | same & ~match
            same = same & match
            if i % 8 == 7 and not (same.any() or replaced.any() or longer.any() or shorter.any()):
                break
            behind, here, ahead = here, ahead, self._having(i + 2)
        longer |= same
        near = np.zeros_like(same)
        for found, length in ((replaced, size), (longer, size + 1), (shorter, size - 1)):
            near |= found & _packed((self._length == length)[None])
        row, word = np.nonzero(near)
        at, bit = np.nonzero(np.unpackbits(near[row, word][:, None].view(np.uint8), axis=1, bitorder="little"))
        return number[row[at]], word[at] * 64 + bit
