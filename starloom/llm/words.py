"""Words of a text, their 64-bit hashes and the distinct five-word shingles.

Words are runs of anything but ASCII white space, with A to Z lower-cased;
every other character stays as it is. Hashes are made for all words of a text
at once: running sums of weighted byte values give every word's own sum as a
difference, which is then freed from the word's place in the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHINGLE_WORDS = 5
#: Bytes hashed at once; a text beyond it is cut at white space.
_PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; a bijection, so distinct values stay distinct."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base & _MASK, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: ASCII characters other than letters and digits.
_IS_MARK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: An odd base has an inverse modulo 2 ** 64.
_powers_up = _powers(_BASE, 1 << 16)
_powers_down = _powers(pow(_BASE, -1, 1 << 64), 1 << 16)


def words(text: str | None) -> list[bytes]:
    """The words of a text in order; none for a null, empty or blank text."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def _sums(piece: bytes, between: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and running sums of the weighted bytes."""
    global _powers_up, _powers_down
    if len(piece) > len(_powers_up):
        _powers_up = _powers(_BASE, 2 * len(piece))
        _powers_down = _powers(pow(_BASE, -1, 1 << 64), 2 * len(piece))
    data = np.frombuffer(piece, dtype=np.uint8)
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~between[data]
    edges = np.flatnonzero(np.diff(inside))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers_up[: len(data)], out=sums[1:])
    return edges[::2], edges[1::2], sums


def _pieces(data: bytes, between: np.ndarray) -> Iterator[bytes]:
    at = 0
    while len(data) - at > _PIECE:
        end = at + _PIECE
        while end < len(data) and not between[data[end]]:
            end += 1
        yield data[at:end]
        at = end
    yield data[at:]


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash for each word of a text, in order."""
    found = []
    for piece in _pieces(text.encode("utf-8", "replace").lower() if text else b"", _IS_SPACE):
        starts, ends, sums = _sums(piece, _IS_SPACE)
        found.append(mix((sums[ends] - sums[starts]) * _powers_down[starts]))
    return np.concatenate(found)


def letter_word_hashes(text: str | None, stem_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words without punctuation, and of their first bytes.

    Here a word is a run of ASCII letters and digits and of any other
    non-ASCII characters, all lower-cased.
    """
    found, stems = [], []
    for piece in _pieces(text.lower().encode("utf-8", "replace") if text else b"", _IS_MARK):
        starts, ends, sums = _sums(piece, _IS_MARK)
        found.append(mix((sums[ends] - sums[starts]) * _powers_down[starts]))
        cut = np.minimum(ends, starts + stem_bytes)
        stems.append(mix((sums[cut] - sums[starts]) * _powers_down[starts]))
    return np.concatenate(found), np.concatenate(stems)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for every run of ``length`` words; empty when there are fewer words."""
    count = max(0, len(hashes) - length + 1)
    total = np.zeros(count, dtype=np.uint64)
    for place, weight in enumerate(_powers_up[1 : length + 1]):
        total += hashes[place : place + count] * weight
    return mix(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def shingles(text: str | None, length: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct shingle hashes of a text.

    A text with fewer words than ``length`` has its whole word sequence as its
    only shingle; a text without words has none.
    """
    hashes = word_hashes(text)
    return distinct(window_hashes(hashes, min(length, len(hashes)))) if len(hashes) else hashes
