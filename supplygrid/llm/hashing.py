"""64-bit hashes of the words of a text, computed on whole arrays instead of word by word."""

from __future__ import annotations

import re

import numpy as np

BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << max(12, n.bit_length())
    if size not in _powers:
        up, down = np.full(size, _BASE), np.full(size, _UNBASE)
        up[0] = down[0] = 1
        _powers[size] = np.cumprod(up), np.cumprod(down)
    return _powers[size]


def _block(data: bytes) -> np.ndarray:
    signs = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(signs) + 2, np.int8)
    inside[1:-1] = (signs > 32) | (signs < 9) | ((signs > 13) & (signs < 32))
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    up, down = _up_to(len(signs))
    sums = np.zeros(len(signs) + 1, np.uint64)
    np.cumsum((signs.astype(np.uint64) + np.uint64(1)) * up[: len(signs)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(text: bytes | None) -> np.ndarray:
    """A hash of every run of characters other than ASCII whitespace, A-Z in lower case."""
    data, at, found = (text or b"").lower(), 0, []
    while at < len(data):
        cut = _SPACE.search(data, at + BLOCK_BYTES) if len(data) - at > BLOCK_BYTES else None
        end = cut.start() if cut else len(data)
        found.append(_block(data[at:end]))
        at = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive words; fewer words count as one window."""
    if not len(words):
        return words
    width = min(width, len(words))
    out = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        out = out * _BASE + words[i : i + len(out)]
    return mix(out + np.uint64(width))
