"""Word positions and 64-bit word hashes of UTF-8 texts, in numpy.

A word is a run of bytes without ASCII white space (space, tab to carriage return).
Short texts are worked through together and long ones in pieces cut between words, so
arrays stay near ``PIECE`` bytes of text each, or the longest word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

PIECE = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BLANKS = [b" ", b"\t", b"\n", b"\v", b"\f", b"\r"]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = _powers(_BASE, PIECE)
_INVERSES = _powers(_INVERSE, PIECE)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one, so that high and low bits depend on all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _piece_ends(text: bytes) -> Iterator[int]:
    """Ends of pieces of at most ``PIECE`` bytes, cut after white space where there is any."""
    at = 0
    while len(text) - at > PIECE:
        cut = max(text.rfind(b, at, at + PIECE) for b in _BLANKS)
        if cut < 0:
            cut = min((p for b in _BLANKS if (p := text.find(b, at + PIECE)) >= 0), default=len(text) - 1)
        at = cut + 1
        yield at
    if at < len(text):
        yield len(text)


def split_words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and its hash: three equally long arrays."""
    starts, ends, hashes, at = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    for end in _piece_ends(text):
        data = np.frombuffer(text, np.uint8, end - at, at)
        n = len(data)
        solid = np.zeros(n + 2, bool)
        solid[1:-1] = (data != 32) & (data - np.uint8(9) > 4)
        edges = np.flatnonzero(solid[1:] != solid[:-1])
        first = edges[::2]
        up, down = (_POWERS, _INVERSES) if n <= PIECE else (_powers(_BASE, n), _powers(_INVERSE, n))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(data * up[:n], out=sums[1:])
        hashes.append(mix((sums[edges[1::2]] - sums[first]) * down[first]))
        starts.append(first + at)
        ends.append(edges[1::2] + at)
        at = end
    return np.concatenate(starts), np.concatenate(ends), np.concatenate(hashes)


@dataclass
class Words:
    """The words of some consecutive texts.

    ``text`` holds the texts joined by line ends. Text ``first + i`` has the words
    ``offsets[i]:offsets[i + 1]`` of ``starts``, ``ends`` (bytes of ``text``) and ``hashes``.
    """

    first: int
    text: bytes
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    def owners(self) -> np.ndarray:
        """For each word, the position of its text within this group."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def words_of(texts: list[bytes], group_bytes: int = PIECE) -> Iterator[Words]:
    """Split texts into words, in groups of about ``group_bytes``; each text is in one group."""
    at = 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (end == at or size + len(texts[end]) < group_bytes):
            size += len(texts[end]) + 1
            end += 1
        text = b"\n".join(texts[at:end])
        starts, ends, hashes = split_words(text)
        text_starts = np.cumsum([0, *(len(t) + 1 for t in texts[at:end])])
        yield Words(at, text, np.searchsorted(starts, text_starts), starts, ends, hashes)
        at = end


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` consecutive words (none if there are fewer)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for i in range(1, size):
        out *= np.uint64(_BASE)
        out += words[i : i + n]
    return mix(out)
