"""Words of whole Arrow text columns as NumPy arrays: positions, 64-bit hashes, windows.

Texts are handled as UTF-8 bytes. Every separator is an ASCII byte, so no
multi-byte character is ever cut. Long columns are taken in slices of a few
megabytes, which bounds the memory of a task whatever the batch holds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 4 << 20
#: For steps that hold many values for each byte or word.
SMALL_SLICE = 1 << 20
_HASH_BLOCK = 1 << 18

_CODES = np.arange(256, dtype=np.uint8)
LOWER = np.where((_CODES >= 65) & (_CODES <= 90), _CODES + 32, _CODES).astype(np.uint8)
#: Word bytes when only white space separates words.
SPACED = ~((_CODES == 32) | ((_CODES >= 9) & (_CODES <= 13)))
#: Word bytes when everything but letters, digits and non-ASCII characters separates words.
ALPHANUMERIC = ((_CODES >= 48) & (_CODES <= 57) | (_CODES >= 65) & (_CODES <= 90)
                | (_CODES >= 97) & (_CODES <= 122) | (_CODES >= 128))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0x5851F42D4C957F2D
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the hash base and of its inverse modulo 2**64."""
    if len(_POWERS[0]) <= n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n + 1, _HASH_BLOCK + 1), base, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.cumprod(steps)
    return _POWERS[0], _POWERS[1]


@dataclass
class Words:
    """Words of a slice of texts: ``starts`` and ``ends`` are offsets into ``data``.

    Text ``i`` has the words ``first[i]`` to ``first[i + 1]``, and its bytes are
    ``data[offsets[i]:offsets[i + 1]]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def texts(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        out = np.empty(len(self.starts), np.uint64)
        i = 0
        while i < len(out):
            j = max(i + 1, int(np.searchsorted(self.ends, self.starts[i] + _HASH_BLOCK, "right")))
            low, high = int(self.starts[i]), int(self.ends[j - 1])
            power, inverse = _powers(high - low)
            sums = np.zeros(high - low + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[self.data[low:high]] * power[:high - low], out=sums[1:])
            start = self.starts[i:j] - low
            out[i:j] = mix((sums[self.ends[i:j] - low] - sums[start]) * inverse[start])
            i = j
        return out


def split_words(column: pa.Array, is_word: np.ndarray = SPACED, lower: bool = False) -> Words:
    """Cut every text of an Arrow column into words; null has none."""
    data, offsets = text_bytes(column)
    if lower:
        data = LOWER[data]
    inside = is_word[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    after = before[1:].copy()
    before = before[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    after[:-1] = inside[1:]
    after[-1:] = False
    cut = offsets[1:] - 1
    after[cut[cut >= 0]] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, one text after the other, and where each begins."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def run_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the values from each start up to before its end; equal runs have equal hashes."""
    power, inverse = _powers(len(hashes))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * power[:len(hashes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive values (order matters)."""
    starts = np.arange(max(0, len(hashes) - size + 1))
    return run_hashes(hashes, starts, starts + size)


def within_text(texts: np.ndarray, size: int) -> np.ndarray:
    """For every run of ``size`` words, whether it lies in one text."""
    return texts[size - 1:] == texts[:len(texts) - size + 1] if len(texts) >= size else np.zeros(0, bool)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece hold about ``limit`` bytes; one text stays whole."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
        for low, high in zip(cuts, cuts[1:]):
            if high > low:
                yield batch.slice(low, high - low)
    pa.default_memory_pool().release_unused()  # Python workers outlive a task and go on to others


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front as long as a column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def list_column(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column: the first ``counts[0]`` values, then the next ``counts[1]``, ..."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))
