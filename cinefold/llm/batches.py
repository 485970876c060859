"""Array helpers for the steps that run on Arrow batches inside tasks.

Ragged data is held as one flat array plus ``offsets``, where item ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text that a task works on at once. Working arrays take some tens of times this.
SLICE_BYTES = 4 << 20
# What a row counts besides its text, so that a slice of empty texts is bounded too.
ROW_BYTES = 64

WHITESPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of every range ``start .. start + length - 1``, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element of the flat array, the item that it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Marks the elements that differ from their predecessor in any of the keys, and the first."""
    starts = np.ones(len(keys[0]), bool)
    starts[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return starts


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive runs whose sizes add up to at most ``limit``. A larger item is a run of its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range, one to one. The constants are those of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array and their offsets, without a copy. Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Each item's elements as one binary value."""
    byte_offsets = pa.array(offsets * flat.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(flat)]
    )


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """The bytes of each text. Null is empty."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def release_memory() -> None:
    """Hand freed memory back. Arrow and NumPy have separate allocators, and a worker would keep the peak of both."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of whole texts of at most ``limit`` bytes, or of one longer text."""
    yield from slice_by_size(byte_lengths(texts) + ROW_BYTES, limit)
    release_memory()


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that are :func:`text_runs` of their ``text`` column."""
    for batch in batches:
        for run in iter_text_slices(batch["text"], limit):
            yield batch[run]


def batches_to_rows(
    batches: Iterable[pa.RecordBatch], at_once: int = 256
) -> Iterator[dict]:
    """The rows of the batches, of which only a few exist as Python objects at a time."""
    for batch in batches:
        for start in range(0, len(batch), at_once):
            yield from batch[start : start + at_once].to_pylist()


def rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Flat rows, gathered into batches of bounded size."""
    gathered, size = [], 0
    for row in rows:
        gathered.append(row)
        size += sum(map(sys.getsizeof, row.values()))
        if size >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(gathered, schema)
            gathered, size = [], 0
    if gathered:
        yield pa.RecordBatch.from_pylist(gathered, schema)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return np.frombuffer(data.tobytes().lower(), np.uint8)


class EncodedWords(NamedTuple):
    """The words of several texts, as places in their common vocabulary."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> EncodedWords:
    """Lower-case A-Z and split at runs of the given ASCII characters, which must include the space."""
    data, offsets = get_bytes_and_offsets(texts)
    folding = bytes.maketrans(separators, b" " * len(separators)).lower()
    data = np.frombuffer(data.tobytes().translate(folding), np.uint8)
    inside = data != ord(" ")
    after_gap = np.concatenate([[True], ~inside])
    after_gap[offsets] = True
    begins = inside & after_gap[:-1]
    letters = data[inside]
    words = to_binary_array(
        letters, np.append(np.flatnonzero(begins[inside]), len(letters))
    ).dictionary_encode()
    return EncodedWords(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(np.flatnonzero(begins), offsets),
    )
