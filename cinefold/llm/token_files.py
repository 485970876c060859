"""Store token ids as Arrow IPC files of fixed-length sequences that a trainer can memory-map.

A folder contains the shard files and a Parquet manifest, ``shards``, that lists them in order. Each shard holds the
token ids of consecutive documents, split into fixed-length rows. Only its last row is padded. The schema is:

- ``input_ids``: fixed-size list of 16-bit ids, or 32-bit ids if the vocabulary requires them;
- ``attention_mask``: fixed-size list of booleans, false for padding;
- ``document_ends``: the ``id`` and ``end`` offset of each document that ends in the row.

Null and empty texts are stored as just the end token. Long texts span multiple rows. Rows with a null id sort first,
and rows with duplicate ids are all stored, ordered by text hash. An empty table produces no shards. No other columns
are read.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinefold.llm import batches as arrays
from cinefold.llm import shard_files
from cinefold.llm.rows import select_id_and_text, get_column_type
from cinefold.llm.tokenization import Encoder, SharedTokenizer
from cinefold.session import get_shuffle_partitions
from cinefold.sources.files import qualify_path


def _build_sequence_batch(
    ids: np.ndarray, doc_ids: pa.Array, ends: np.ndarray, length: int
) -> pa.RecordBatch:
    """Split ``ids`` into padded rows of ``length`` tokens and record the document boundaries given by ``ends``."""
    n_rows = -(-len(ids) // length)
    padding = (0, n_rows * length - len(ids))
    doc_ends = pa.StructArray.from_arrays(
        [doc_ids, pa.array((ends - 1) % length + 1, pa.int32())], ["id", "end"]
    )
    list_offsets = np.searchsorted(ends, np.arange(n_rows + 1) * length, "right")
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(
                np.pad(ids, padding), length
            ),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                np.pad(np.ones(len(ids), bool), padding), length
            ),
            "document_ends": pa.ListArray.from_arrays(list_offsets, doc_ends),
        }
    )


def _iter_sequence_batches(
    batches: Iterable[pa.RecordBatch],
    id_type: pa.DataType,
    encoder: Encoder,
    end_id: int,
    length: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the sequence batches for one shard. Tokens that do not fill a row carry over to the next batch."""
    ids = np.empty(
        0, np.uint16 if max(encoder.highest_id, end_id) < 1 << 16 else np.uint32
    )
    doc_ids = pa.array([], id_type)
    ends = np.empty(0, np.int64)
    for batch in batches:
        new_ids, offsets = encoder.encode(batch["text"], end_id)
        doc_ids = pa.concat_arrays([doc_ids, batch["id"]])
        ends = np.append(ends, len(ids) + offsets[1:])
        ids = np.append(ids, new_ids.astype(ids.dtype))
        if aligned_length := len(ids) - len(ids) % length:
            n_docs = np.searchsorted(ends, aligned_length, "right")
            yield _build_sequence_batch(
                ids[:aligned_length], doc_ids[:n_docs], ends[:n_docs], length
            )
            ids = ids[aligned_length:]
            doc_ids = doc_ids[n_docs:]
            ends = ends[n_docs:] - aligned_length
    if len(ids):
        yield _build_sequence_batch(ids, doc_ids, ends, length)


def _write_shard(sequences: Iterator[pa.RecordBatch], folder: str) -> dict[str, list]:
    first = next(sequences)
    name, sink = shard_files.create(folder, ".arrow")
    n_sequences = n_tokens = 0
    with sink, pa.ipc.new_file(sink, first.schema) as writer:
        for batch in chain([first], sequences):
            writer.write_batch(batch)
            n_sequences += len(batch)
            n_tokens += batch["attention_mask"].values.true_count
    return {"file": [name], "n_sequences": [n_sequences], "n_tokens": [n_tokens]}


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer: SharedTokenizer,
    end_id: int,
    sequence_length: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids in ascending document id order.

    The texts are range-partitioned in one shuffle, and each task streams its partition to a shard. The folder must be
    new. It is complete once the ``shards`` manifest exists, listing each file's ``first_token`` and ``first_sequence``.
    """
    folder = qualify_path(documents.sparkSession, folder)
    # Duplicate rows are interchangeable, so break ties by input partition. This reduces skew from heavy duplication.
    texts = select_id_and_text(documents, id_column, text_column).withColumn(
        "origin", F.spark_partition_id()
    )
    sort_keys = ["id", F.xxhash64("text"), "origin"]

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = arrays.split_batches(batches)
        if (first := next(slices, None)) is not None:
            encoder = tokenizer.encoder()
            sequences = _iter_sequence_batches(
                chain([first], slices),
                first["id"].type,
                encoder,
                end_id,
                sequence_length,
            )
            yield pa.record_batch(
                {"first_id": first["id"][:1], **_write_shard(sequences, folder)}
            )

    shards = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            write_partition,
            f"first_id {get_column_type(texts, 'id')}, file string, n_sequences long, n_tokens long",
        )
    )
    cumulative_window = Window.orderBy("file")
    shards.withColumns(
        {
            "first_sequence": F.sum("n_sequences").over(cumulative_window)
            - F.col("n_sequences"),
            "first_token": F.sum("n_tokens").over(cumulative_window)
            - F.col("n_tokens"),
        }
    ).write.parquet(f"{folder}/shards")


class ShardReader:
    """Random-access reader for the sequences in one shard. Reads from local files are zero-copy."""

    def __init__(self, folder: str, name: str):
        self._reader = pa.ipc.open_file(shard_files.open_file(folder, name))
        self._rows_before = arrays.lengths_to_offsets(
            np.array([len(batch) for batch in _iter_batches(self._reader)])
        )

    def __len__(self) -> int:
        return int(self._rows_before[-1])

    def __getitem__(self, row: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask of one sequence."""
        if not 0 <= row < len(self):
            raise IndexError(row)
        batch_index = np.searchsorted(self._rows_before, row, "right") - 1
        batch = self._reader.get_batch(batch_index)
        offset = row - self._rows_before[batch_index]
        return (
            batch["input_ids"][offset].values.to_numpy(),
            batch["attention_mask"][offset].values,
        )


def _iter_batches(reader: pa.RecordBatchFileReader) -> Iterator[pa.RecordBatch]:
    return map(reader.get_batch, range(reader.num_record_batches))


def _read_shard(folder: str, name: str, start: int) -> Iterator[pa.RecordBatch]:
    buffered_ids = np.empty(0, "<u4")
    with shard_files.open_file(folder, name) as file:
        for batch in _iter_batches(pa.ipc.open_file(file)):
            doc_ends = batch["document_ends"]
            row_starts = (
                arrays.parent_indices(doc_ends.offsets.to_numpy())
                * batch["input_ids"].type.list_size
            )
            offsets = np.append(
                0,
                len(buffered_ids)
                + row_starts
                + doc_ends.values.field("end").to_numpy(),
            )
            ids = np.append(buffered_ids, batch["input_ids"].values.to_numpy())
            yield pa.record_batch(
                {
                    "id": doc_ends.values.field("id"),
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": arrays.to_binary_array(ids, offsets),
                }
            )
            start, buffered_ids = start + offsets[-1], ids[offsets[-1] :]


def read_token_files(
    spark: SparkSession, folder: str, id_column: str = "doc_id"
) -> DataFrame:
    """Return one row per stored document, with its id, global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` holds the token ids, including the end token, as little-endian unsigned 32-bit integers.
    """
    folder = qualify_path(spark, folder)
    shards = spark.read.parquet(f"{folder}/shards")

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_shard(folder, shard["file"], shard["first_token"])

    schema = f"id {get_column_type(shards, 'first_id')}, start long, n_tokens long, ids binary"
    repartitioned_df = shards.repartitionByRange(get_shuffle_partitions(spark), "file")
    return repartitioned_df.mapInArrow(read_partition, schema).withColumnRenamed(
        "id", id_column
    )
