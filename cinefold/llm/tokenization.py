"""Cached tokenization with a ``tokenizers`` file, much cheaper than encoding every text from scratch.

Most tokenizers split text before whitespace and punctuation and encode the parts independently. These parts repeat
heavily in a corpus, so each worker encodes a distinct part roughly once and assembles the ids with array operations.
"""

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cinefold.llm import batches as arrays

# Cache size limit. Above it, the newer half of the entries is evicted, since frequent parts tend to be cached first.
REMEMBERED_BYTES = 24 << 20
PARTS_PER_CALL = 256

# Samples covering every kind of split point. If splitting changes their ids, the encoder falls back to whole texts.
PROBE_TEXTS = (
    "It's a test,  of 12 345 cuts.\n\nNew line: \tend. ",
    " naïve\u00a0 café\u2003 x;y!? z.\r\n",
    "of the.. a",
)


def _build_byte_mask(members: bytes) -> bytes:
    return bytes(byte in members for byte in range(256))


def _find_split_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return part start offsets plus the end offset, splitting at whitespace after a word or punctuation after a letter."""
    raw = data.tobytes()
    is_whitespace = np.frombuffer(
        raw.translate(_build_byte_mask(arrays.WHITESPACE)), bool
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_whitespace[1:] & (data[:-1] > ord(" "))
    # Non-ASCII whitespace has UTF-8 lead byte C2 (two bytes) or E1-E3 (three bytes). Don't split after such sequences.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    punctuation_offsets = np.flatnonzero(
        np.frombuffer(raw.translate(_build_byte_mask(b".,;:!?")), bool)
    )
    previous_bytes = data[punctuation_offsets - 1] | 0x20
    is_boundary[
        punctuation_offsets[(previous_bytes >= ord("a")) & (previous_bytes <= ord("z"))]
    ] = True
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """Encodes texts like ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.highest_id = max(self._tokenizer.get_vocab().values())
        self._parts = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        probes = pa.array(PROBE_TEXTS)
        self._separable = np.array_equal(
            self._encode_in_parts(probes)[0], self._encode_whole(probes)[0]
        )

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, appending ``end_id`` to each text if given."""
        ids, offsets = (
            self._encode_in_parts(texts)
            if self._separable
            else self._encode_whole(texts)
        )
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(
            chain.from_iterable(ids), np.uint32
        ), arrays.lengths_to_offsets(np.fromiter(map(len, ids), int))

    def _encode_in_parts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        while self._parts.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            self._parts, self._ids = (
                self._parts[: len(self._parts) // 2],
                self._ids[: len(self._ids) // 2],
            )
        arrays.release_memory()
        data, offsets = arrays.get_bytes_and_offsets(texts)
        if not len(data):
            return np.empty(0, np.uint32), offsets
        split_offsets = _find_split_offsets(data, offsets)
        parts = arrays.to_binary_array(data, split_offsets).dictionary_encode()
        cache_indices = self._places_of(parts.dictionary)
        ids = self._ids.take(cache_indices[parts.indices.to_numpy()])
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(split_offsets, offsets)],
        )

    def _places_of(self, parts: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``parts``, encoding and caching any misses."""
        # Build the hash table on the input parts (the smaller side) and probe with the cache. Non-matches use a spare slot.
        indices = np.full(len(parts) + 1, -1, np.int32)
        indices[pc.index_in(self._parts, parts).fill_null(-1).to_numpy()] = np.arange(
            len(self._parts), dtype=np.int32
        )
        cache_misses = np.flatnonzero(indices[:-1] < 0)
        indices[cache_misses] = len(self._parts) + np.arange(len(cache_misses))
        new_parts = parts.take(cache_misses)
        new_ids = (
            self._ids_of(new_parts[i : i + PARTS_PER_CALL])
            for i in range(0, len(new_parts), PARTS_PER_CALL)
        )
        self._parts, self._ids = pa.concat_arrays(
            [self._parts, new_parts]
        ), pa.concat_arrays([self._ids, *new_ids])
        return indices

    def _ids_of(self, parts: pa.Array) -> pa.Array:
        words = parts.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(
            np.array(encoded.word_ids, int), np.arange(len(parts) + 1)
        )
        return pa.ListArray.from_arrays(offsets, pa.array(encoded.ids, pa.uint32()))


class SharedTokenizer:
    """Broadcasts a tokenizer file to the executors. Relative paths resolve against ``folder``, else ``TOKENIZER_DIR``."""

    def __init__(self, spark: SparkSession, file: str, folder: str | None = None):
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), file)
        self._broadcast = spark.sparkContext.broadcast(
            {"definition": path.read_text(encoding="utf-8")}
        )

    def encoder(self) -> Encoder:
        """Return this process's encoder, cached in the broadcast value so later tasks on the worker can reuse it."""
        worker_state = self._broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"])
        return worker_state["encoder"]
