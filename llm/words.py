"""Word positions and 64-bit word hashes of whole Arrow text columns.

A text column's values lie back to back in one byte buffer. Cutting that buffer
into words and hashing them there takes a few numpy passes instead of a Python
step for each word. Words are runs of bytes that a 256-entry table marks, so any
rule that decides byte by byte (white space, ASCII punctuation) can be used.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes worked on at once. It bounds the temporary arrays, not the texts.
BLOCK = 1 << 18

_random = np.random.default_rng(20240517)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64)
#: Odd, so that it has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15


def word_bytes(separators: bytes) -> np.ndarray:
    """The table of a word rule: which bytes belong to words, given those that do not."""
    table = np.ones(256, dtype=bool)
    table[np.frombuffer(separators, dtype=np.uint8)] = False
    return table


#: Words between ASCII white space.
SPACED = word_bytes(b" \t\n\v\f\r")
#: Words of ASCII letters, digits and all other characters beyond ASCII.
ALPHANUMERIC = word_bytes(bytes(x for x in range(128) if not chr(x).isalnum()))

#: Byte table that lower-cases A-Z and leaves everything else.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


#: Masks that keep the first bytes of eight, by their number.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of a base and of its inverse, grown when longer ones are asked for."""

    def __init__(self, base: int) -> None:
        self.base, self.up, self.down = base, np.empty(0, np.uint64), np.empty(0, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            n = max(n, BLOCK + 1)
            self.up, self.down = _powers(self.base, n), _powers(pow(self.base, -1, 2**64), n)
        return self.up, self.down


_BYTE_POWERS = _Powers(_BASE)
_WINDOW_POWERS = [_Powers(0xD1342543DE82EF95), _Powers(0xAF251AF3B0F025B5)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits; a one-to-one map."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and each value's offsets in them; null has no bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of every word; no word runs over a value's edge."""
    return marked_spans(table[data], offsets)


def marked_spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of every word, given for each byte whether it belongs to one."""
    if not len(inside):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(inside))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes; spans are in order and do not overlap."""
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        begin = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, begin + BLOCK, side="right")))
        s, e = starts[at:to] - begin, ends[at:to] - begin
        n = int(e[-1])
        up, down = _BYTE_POWERS(n + 1)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE[data[begin : begin + n]] * up[:n], out=sums[1:])
        out[at:to] = (sums[e] - sums[s]) * down[s]
        at = to
    return mix(out)


def short_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Another 64-bit hash of each span's bytes, of which none may be zero. It takes eight
    bytes at once, which is faster where most spans are short."""
    eights = np.ndarray(len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,))
    size = ends - starts
    out = mix(eights[starts] & _FIRST_BYTES[np.minimum(size, 8)])
    more = np.flatnonzero(size > 8)
    for at in range(8, 64, 8):
        out[more] = mix(out[more] ^ eights[starts[more] + at] & _FIRST_BYTES[np.minimum(size[more] - at, 8)])
        more = more[size[more] > at + 8]
    out[more] = word_hashes(data, starts[more], ends[more])
    return out


def window_hashes(words: np.ndarray, size: int, lane: int = 0) -> np.ndarray:
    """A 64-bit hash of every run of `size` word hashes, one for each start. The two
    lanes are independent; together they make a 128-bit hash."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = np.empty(count, dtype=np.uint64)
    for at in range(0, count, BLOCK):
        n = min(BLOCK, count - at)
        up, down = _WINDOW_POWERS[lane](n + size)
        sums = np.zeros(n + size, dtype=np.uint64)
        np.cumsum(words[at : at + n + size - 1] * up[: n + size - 1], out=sums[1:])
        out[at : at + n] = (sums[size:] - sums[:n]) * down[:n]
    return mix(out)


def pieces(batch: pa.RecordBatch, column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about `most` bytes of text each; a row is
    never cut. It keeps temporary arrays small whatever the batch holds."""
    _, offsets = text_buffer(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to
