"""Splitting Arrow text columns into words a whole block at a time.

Words are runs of wanted bytes. All bytes of a non-ASCII character in UTF-8
are 0x80 or above, so a set of ASCII separators never cuts a character.
"""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def bytes_except(separators: str) -> np.ndarray:
    """A table saying of each byte value whether it belongs to a word."""
    wanted = np.ones(256, dtype=bool)
    wanted[[ord(c) for c in separators]] = False
    return wanted


# Everything but ASCII white space.
UNSPACED = bytes_except(" \t\n\v\f\r")
# ASCII letters and digits, and every non-ASCII character.
ALPHANUMERIC = bytes_except("".join(chr(i) for i in range(128) if not chr(i).isalnum()))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column, and the offset at which each row starts and the last ends. Null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def split_words(texts: pa.Array, wanted: np.ndarray, lower: bool = True) -> tuple[pa.Array, np.ndarray]:
    """All words of a column with A-Z lower-cased (unless ``lower`` is false), and for each row the number of words before it (then the total)."""
    data, rows = text_bytes(texts)
    data = LOWER[data] if lower else data
    padded = np.zeros(len(data) + 2, dtype=bool)
    inside = padded[1:-1]
    inside[:] = wanted[data]
    edges = rows[(rows > 0) & (rows < len(data))]  # a word ends with its row
    first = inside & ~padded[:-2]
    first[edges] = inside[edges]
    last = inside & ~padded[2:]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    offsets = np.zeros(len(starts) + 1, dtype=np.int32)
    np.cumsum(np.flatnonzero(last) + 1 - starts, out=offsets[1:])
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    return words, np.searchsorted(starts, rows)


def release_memory() -> None:
    """Give back what freed blocks still occupy, as Spark keeps its Python processes for later tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library
    if trim:
        trim(0)


def releasing(mapper: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``mapper``, giving back memory once it has ended and its own variables are gone."""

    @functools.wraps(mapper)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from mapper(batches)
        release_memory()

    return run


def in_blocks(batches: Iterator[pa.RecordBatch], text: str, size: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of about ``size`` bytes of text. A longer single text makes a table alone."""
    held: list[pa.RecordBatch] = []
    held_bytes = 0
    for batch in batches:
        _, ends = text_bytes(batch.column(text))
        row = 0
        while row < batch.num_rows:
            stop = int(np.searchsorted(ends, ends[row] + size - held_bytes, side="right")) - 1
            if stop <= row and held:
                block = pa.Table.from_batches(held).combine_chunks()
                held, held_bytes = [], 0  # before the block is used, as it is a copy
                yield block
                del block
                continue
            stop = max(stop, row + 1)
            held.append(batch.slice(row, stop - row))
            held_bytes += int(ends[stop] - ends[row])
            row = stop
    if held:
        block = pa.Table.from_batches(held).combine_chunks()
        held = []
        yield block
        del block
    release_memory()


def column(table: pa.Table, name: str) -> pa.Array:
    """A table's column as one array."""
    found = table.column(name)
    if found.num_chunks == 1:
        return found.chunk(0)  # not a copy
    found = found.combine_chunks()
    return found if isinstance(found, pa.Array) else pa.concat_arrays(found.chunks) if found.num_chunks else pa.array([], found.type)
