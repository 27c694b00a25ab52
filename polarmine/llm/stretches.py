"""Per-word work on whole batches of texts, done once for each distinct word.

A stretch is a run of ASCII white space with the word after it.  A batch's texts
are cut into stretches without copying them, equal stretches are found by Arrow's
dictionary encoding, and only the distinct ones are handed to Python code.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
TEXTS_AT_ONCE = 500
TEXTS_TOGETHER = 2500


def spread(texts: pa.Array, encode: Callable[[list[str]], list[bytes]], dtype=np.uint32) -> Iterator[np.ndarray]:
    """The values of each text: those of its stretches, joined in order.

    ``encode`` gets the distinct stretches and returns the bytes of the values of
    each, of type ``dtype``.  A null text has no values.
    """
    texts = texts.cast(pa.string()).fill_null("")
    for low in range(0, len(texts), TEXTS_TOGETHER):  # bounds the memory for distinct stretches
        yield from _spread(texts.slice(low, TEXTS_TOGETHER), encode, dtype)


def _spread(texts: pa.StringArray, encode: Callable[[list[str]], list[bytes]], dtype) -> Iterator[np.ndarray]:
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2] or pa.py_buffer(b"")
    white = WHITE[np.frombuffer(data, np.uint8)[:offsets[-1]]]
    begins = np.zeros(len(white) + 1, bool)
    begins[1:-1] = white[1:] & ~white[:-1]
    begins[offsets] = True
    begins[:offsets[0]] = False
    bounds = np.flatnonzero(begins).astype(np.int32)
    found = pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), data).dictionary_encode()
    codes, first = found.indices.to_numpy(), np.searchsorted(bounds, offsets)
    values = encode(found.dictionary.to_pylist())
    sizes = np.fromiter(map(len, values), np.int64, len(values)) // np.dtype(dtype).itemsize
    pool, places = np.frombuffer(b"".join(values), dtype), np.cumsum(sizes) - sizes
    for low in range(0, len(texts), TEXTS_AT_ONCE):
        ends = first[low:low + TEXTS_AT_ONCE + 1]
        inside = codes[ends[0]:ends[-1]]
        before = np.r_[0, np.cumsum(sizes[inside])]
        joined = pool[np.repeat(places[inside] - before[:-1], sizes[inside]) + np.arange(before[-1])]
        cuts = before[ends - ends[0]].tolist()
        yield from (joined[a:b] for a, b in zip(cuts, cuts[1:]))
