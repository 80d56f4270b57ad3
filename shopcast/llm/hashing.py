"""Vectorised hashes of words and word shingles.

Words are runs of characters other than ASCII white space, compared with A-Z
lower-cased.  A whole batch of texts is hashed with a few array operations:
each byte gets a random 64-bit value times a power of an odd base, so a
word's hash is a difference of two prefix sums, scaled back to position 0.
Equal words always have equal hashes; callers that need certainty compare
the words themselves afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

SEGMENT_BYTES = 1 << 19
GROUP_CHARS = 1 << 19
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_SPACES = b" \t\n\x0b\x0c\r"


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values; each seed gives an independent-looking order."""
    x = values ^ np.uint64((seed * 0xD1342543DE82EF95 + 0x2545F4914F6CDD1D) & _MASK)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Byte values (A-Z as a-z), white-space flags, powers of the base and of its inverse."""
    values = mix(np.arange(256, dtype=np.uint64), 7)
    values[65:91] = values[97:123]
    space = np.zeros(256, bool)
    space[list(_SPACES)] = True
    size = 2 * SEGMENT_BYTES
    powers = np.full(size, _BASE, np.uint64)
    inverses = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    powers[0] = inverses[0] = 1
    return values, space, np.multiply.accumulate(powers), np.multiply.accumulate(inverses)


def _segment_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and hashes of the words in at most 2 * SEGMENT_BYTES bytes."""
    values, space, powers, inverses = _tables()
    blank = space[data]
    edges = np.flatnonzero(np.diff(blank, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.add.accumulate(values[data] * powers[:len(data)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * inverses[starts], 1)


def _long_word_hash(data: np.ndarray) -> np.ndarray:
    """Hash of one word longer than a segment, from the hashes of its parts."""
    total = np.zeros(1, np.uint64)
    for at in range(0, len(data), SEGMENT_BYTES):
        total = mix(total + _segment_hashes(data[at:at + SEGMENT_BYTES])[1][:1], 2)
    return total


def hash_words(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds): text i's words are ``hashes[bounds[i]:bounds[i + 1]]``."""
    return locate_words(texts)[:2]


def locate_words(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``hash_words``, and for every word the byte of its UTF-8 text where it starts.

    The starts have one more entry per text, its length in bytes, so text i's
    are ``starts[bounds[i] + i:bounds[i + 1] + i + 1]``.  A null text has no words.  Memory besides the result is bounded by the
    segment size, however long a text is.
    """
    encoded = [(t or "").encode("utf-8", "replace") for t in texts]
    first = np.cumsum([0] + [len(e) + 1 for e in encoded])
    data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
    space = _tables()[1]
    starts, hashes, at = [], [], 0
    while at < len(data):
        end = min(at + SEGMENT_BYTES, len(data))
        if end < len(data):
            gap = np.flatnonzero(space[data[end:end + SEGMENT_BYTES]])
            if len(gap):
                end += int(gap[0])
            else:
                # a word longer than a segment: hash it alone
                gaps = np.flatnonzero(space[data[at:end]])
                if len(gaps):
                    end = at + int(gaps[-1]) + 1
                else:
                    while end < len(data) and not space[data[end]]:
                        nxt = np.flatnonzero(space[data[end:end + SEGMENT_BYTES]])
                        end = end + int(nxt[0]) if len(nxt) else min(end + SEGMENT_BYTES, len(data))
                    starts.append(np.array([at]))
                    hashes.append(_long_word_hash(data[at:end]))
                    at = end
                    continue
        s, h = _segment_hashes(data[at:end])
        starts.append(s + at)
        hashes.append(h)
        at = end
    if not starts:
        return np.zeros(0, np.uint64), np.zeros(1, np.int64), np.zeros(0, np.int64)
    places = np.concatenate(starts)
    bounds = np.searchsorted(places, first)
    places = np.insert(places, bounds[1:], first[1:] - 1) - np.repeat(first[:-1], np.diff(bounds) + 1)
    return np.concatenate(hashes), bounds, places


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds) of every run of ``size`` words inside one text.

    Texts with fewer words have none.
    """
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    out = np.concatenate([[0], np.cumsum(counts)])
    if len(words) < size:
        return np.zeros(0, np.uint64), out
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total += words[k:len(words) - size + 1 + k] * np.uint64(pow(_BASE, 2 * k + 1, 1 << 64))
    first = np.repeat(bounds[:-1] - out[:-1], counts) + np.arange(out[-1])
    return mix(total[first], 3), out


def text_groups(texts: Sequence[str | None], limit: int = GROUP_CHARS) -> Iterator[tuple[int, int]]:
    """Consecutive (from, to) ranges of texts with about ``limit`` characters each."""
    begin = size = 0
    for i, text in enumerate(texts):
        n = len(text or "") + 1
        if i > begin and size + n > limit:
            yield begin, i
            begin, size = i, 0
        size += n
    if begin < len(texts):
        yield begin, len(texts)
