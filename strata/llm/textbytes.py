"""Arrow text columns as flat byte arrays, with the words and lines in them.

The work on a batch runs in numpy over the UTF-8 bytes of many documents at
once. A batch is cut into blocks of whole documents, so memory stays bounded
by the block size and the longest single document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BLOCK_BYTES = 1 << 18

#: The white space that separates words: tab to carriage return, and space.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

IS_LETTER = np.zeros(256, dtype=bool)
IS_LETTER[65:91] = IS_LETTER[97:123] = IS_LETTER[0xC3] = True

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


@dataclass
class Block:
    """Whole documents end to end: `data[bounds[i]:bounds[i + 1]]` is document `first + i`."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def total(self, marks: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each document."""
        sums = np.concatenate(([0], np.cumsum(marks, dtype=np.int64)))
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]


@dataclass
class Spans:
    """Byte ranges in a block, in order; `counts[i]` of them lie in document i."""

    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)


def pass_few_texts(spark: SparkSession) -> None:
    """Texts are long, so hand Python about four megabytes at a time, unless the session has a limit of its own.

    A batch is in memory several times: in Spark's buffers on both ways, and in every worker of a task.
    """
    size = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(size, None) is None:
        spark.conf.set(size, "4m")


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The documents of a text column in blocks of about `size` bytes; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield Block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def _spans(block: Block, breaks: np.ndarray) -> Spans:
    """Maximal runs of bytes that are no break; a document's end also ends a run."""
    inside = np.concatenate((~breaks, [False]))
    before = np.concatenate(([False], inside[:-1]))
    before[block.bounds] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.concatenate((inside[1:], [False]))
    at = block.bounds[1:] - 1
    after[at[at >= 0]] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return Spans(starts, ends, np.diff(np.searchsorted(starts, block.bounds)))


def words(block: Block) -> Spans:
    """Runs of bytes other than white space."""
    return _spans(block, IS_SPACE[block.data])


def lines(block: Block) -> Spans:
    """The non-empty lines, without their line feeds."""
    return _spans(block, block.data == 10)


def letter_runs(block: Block) -> Spans:
    """Runs of the letters A to Z in either case and of the characters from U+00C0 to U+00FF."""
    # Those characters are the byte C3 and one more.
    second = np.concatenate(([False], block.data[:-1] == 0xC3))[: len(block.data)]
    return _spans(block, ~(IS_LETTER[block.data] | second))


def span_values(block: Block, spans: Spans) -> pa.Array:
    """The bytes of each span."""
    edges = np.zeros(len(block.data) + 1, np.int8)
    edges[spans.starts] += 1
    edges[spans.ends] -= 1
    offsets = np.concatenate(([0], np.cumsum(spans.ends - spans.starts)))
    data = block.data[np.cumsum(edges[:-1], dtype=np.int8).astype(bool)]
    return pa.Array.from_buffers(pa.large_binary(), len(spans.starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = max(n, 2 * BLOCK_BYTES)
        inverse = np.uint64(pow(int(_ODD), -1, 2**64))
        for name, base in (("up", _ODD), ("down", inverse)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def span_hashes(block: Block, spans: Spans) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, equal wherever the bytes are equal."""
    up, down = _power_tables(len(block.data) + 1)
    sums = np.empty(len(block.data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(_BYTE_CODES[block.data] * up[: len(block.data)], out=sums[1:])
    return mix((sums[spans.ends] - sums[spans.starts]) * down[spans.starts])


def window_hashes(hashes: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of `width` consecutive words inside a document.

    Returns the hashes and the position of each window's first word. Documents
    with fewer words have no window.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for j in range(width):
        total = total * _ODD + hashes[j : j + n]
    ends = np.repeat(np.cumsum(counts), counts)[:n]
    at = np.flatnonzero(np.arange(n) + width <= ends)
    return mix(total[at]), at
