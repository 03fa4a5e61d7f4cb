"""Splits and hashes the words of whole Arrow text columns with NumPy.

A word hash is a polynomial in the word's bytes (modulo 2**64, then mixed),
read off running sums over the text buffer, so no Python object is made for a
word.  The buffer is worked through in blocks of about a megabyte that end
between words, whatever the length of a document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _alphabet(is_word) -> np.ndarray:
    """Per byte: 0 between words, else the byte with A-Z in lower case, plus one."""
    lower = [b + 32 if 65 <= b <= 90 else b for b in range(256)]
    return np.array([lower[b] + 1 if is_word(lower[b]) else 0 for b in range(256)], dtype=np.uint64)


#: Words end at a space or one of the control characters tab to carriage return.
SPACED = _alphabet(lambda b: b != 32 and not 9 <= b <= 13)
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = _alphabet(lambda b: 48 <= b <= 57 or 97 <= b <= 122 or b >= 128)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over all bits of the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of a text column, in order.

    `first[d]` to `first[d + 1]` are the words of document d; `last_byte` is
    each word's last byte plus one, in lower case.
    """

    hashes: np.ndarray
    first: np.ndarray
    last_byte: np.ndarray


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each text's offset in them; null is empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset: column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    text = np.frombuffer(data, dtype=np.uint8)[ends[0]: ends[-1]] if data is not None else np.zeros(0, np.uint8)
    return text, ends - ends[0]


def slices(batch: pa.RecordBatch, column: int, size: int):
    """Cut a batch into runs of rows with about `size` bytes of text each, so memory stays bounded."""
    _, offsets = column_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield batch.slice(at, stop - at)
        at = stop


def split_words(column: pa.Array, alphabet: np.ndarray = SPACED) -> Words:
    """Find and hash every word of every text of an Arrow string column."""
    text, offsets = column_bytes(column)
    begins = np.zeros(len(text) + 1, dtype=bool)
    begins[offsets] = True
    powers, inverses = _powers(min(len(text), BLOCK))
    parts, starts, lasts = [], [], []
    at = 0
    while at < len(text):
        stop = _block_end(text, begins, alphabet, at)
        if stop - at > len(powers):
            powers, inverses = _powers(stop - at)
        value = alphabet[text[at:stop]]
        inside = value != 0
        new = begins[at:stop]
        start = inside.copy()
        start[1:] &= ~inside[:-1] | new[1:]
        end = inside.copy()
        end[:-1] &= ~inside[1:] | new[1:]
        start, end = np.flatnonzero(start), np.flatnonzero(end)
        total = np.cumsum(value * powers[: stop - at])
        before = np.where(start > 0, total[start - 1], np.uint64(0))
        parts.append(mix((total[end] - before) * inverses[start]))
        lasts.append(value[end].astype(np.uint16))
        starts.append(start + at)
        at = stop
    hashes = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    where = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    last = np.concatenate(lasts) if lasts else np.zeros(0, np.uint16)
    return Words(hashes, np.searchsorted(where, offsets), last)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(max(n - 1, 0), x, np.uint64)]), dtype=np.uint64) for x in (_BASE, _INVERSE))


def _block_end(text: np.ndarray, begins: np.ndarray, alphabet: np.ndarray, at: int) -> int:
    """The last place within a block of `at` where no word is cut, or else the next one."""
    size = BLOCK
    while at + size < len(text):
        cut = np.flatnonzero((alphabet[text[at + size // 2: at + size]] == 0) | begins[at + size // 2: at + size])
        if len(cut):
            return at + size // 2 + int(cut[-1]) if cut[-1] + size // 2 else at + size
        size *= 2
    return len(text)
