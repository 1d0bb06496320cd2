"""Words of whole batches of texts as arrays of hashes, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Letters and digits of ASCII, and all bytes of other characters, are parts of words.
IN_WORD = np.array([chr(b).isalnum() or b >= 0x80 for b in range(256)])
POWERS = np.cumprod(np.full(1 << 12, 0x9E3779B97F4A7C15, dtype=np.uint64))


@dataclass(frozen=True)
class Words:
    """One entry per word: hash, text it belongs to, and its place within that text."""

    hash: np.ndarray
    text: np.ndarray
    place: np.ndarray


def words(texts: pa.Array) -> Words:
    """Lower-cased words of a few texts; nulls have none."""
    texts = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    part = IN_WORD[data]
    starts = part & ~np.r_[False, part[:-1]]
    first = offsets[:-1][np.diff(offsets) > 0]
    starts[first] = part[first]
    start, inside = np.flatnonzero(starts), np.flatnonzero(part)
    if not len(start):
        return Words(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
    begin = np.cumsum(part)[start] - 1
    depth = np.arange(len(inside)) - np.repeat(begin, np.diff(np.r_[begin, len(inside)]))
    hashes = np.add.reduceat((data[inside] + np.uint64(1)) * POWERS[depth % len(POWERS)], begin)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    before = np.r_[0, np.cumsum(starts)][offsets]
    text = np.repeat(np.arange(len(texts)), np.diff(before))
    return Words(hashes, text, np.arange(len(text)) - before[text])


def pieces(texts: pa.Array, size: int = 1 << 20) -> Iterator[tuple[int, pa.Array]]:
    """``texts`` in slices of about ``size`` bytes with the place of their first text; no text is cut."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(ends, (ends[begin - 1] if begin else 0) + size, side="right")))
        yield begin, texts.slice(begin, end - begin)
        begin = end
