"""Hash the words and word sequences of many texts at once with array arithmetic.

Words are runs of characters other than ``[\\x20\\x09-\\x0D]``, with A to Z in lower case.  Equal words
have equal 64-bit hashes; different ones collide with a chance of about one in 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are handled in groups of about this many bytes, so that the arrays stay in the processor's cache.
GROUP_BYTES = 1 << 17
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_LOWER = np.arange(256, dtype=np.uint64) + 1
_LOWER[65:91] += 32


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_groups(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, bounds) for consecutive texts: text i of a group is bytes[bounds[i]:bounds[i + 1]]."""
    texts = texts.cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + GROUP_BYTES, "right")) - 1)
        yield data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, places): the words of text i of a group are hashes[places[i]:places[i + 1]]."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    solid = ~_SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    begins[edges] = solid[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    place = np.arange(len(data)) - np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(data)]))
    powers = np.cumprod(np.full(int(place.max()) + 1, _FACTOR))
    letters = np.where(solid, _LOWER[data], np.uint64(0)) * powers[place]
    return mixed(np.add.reduceat(letters, starts)), np.searchsorted(starts, bounds)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The hashes of each text's distinct sequences of ``size`` words, sorted.

    A text with fewer words is one sequence; one without words has none.
    """
    for data, bounds in text_groups(texts):
        words, places = word_hashes(data, bounds)
        sequences = _sequences(words, size)
        for first, last in zip(places[:-1].tolist(), places[1:].tolist()):
            if last - first >= size:
                yield np.unique(sequences[first:last - size + 1])
            else:
                yield _sequences(words[first:last], last - first)


def _sequences(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each ``width`` words in a row."""
    count = len(words) - width + 1
    if not width or count < 1:
        return words[:0]
    total, factor = np.full(count, width, np.uint64), _FACTOR
    for i in range(width):
        total += words[i:i + count] * factor
        factor = factor * _FACTOR
    return mixed(total)
