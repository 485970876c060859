"""A two-level index that maps URL keys to capture locations.

Entries are sorted by key and split into *blocks* of JSON lines, each a separate gzip member. Every index file has a
sparse *directory* with the first and last key and the byte range of each block, and the Parquet table ``shards`` stores
each file's key range. A lookup finds the candidate blocks by binary search and reads only those byte ranges.

The captures for one key may span multiple blocks and files, in which case they are read by multiple tasks.
"""

import gzip
import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from cinefold.llm import shard_files
from cinefold.llm.batches import rows_to_batches, batches_to_rows

ENTRIES_PER_BLOCK = 512
# A key and a byte range in a file. Index entries use this to locate records, and directory lookups to locate blocks.
INDEX_ENTRY_SCHEMA = pa.schema(
    {
        "key": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


def _encode_block(rows: list[dict]) -> bytes:
    return gzip.compress(
        "".join(json.dumps(row) + "\n" for row in rows).encode(), 6, mtime=0
    )


def _decode_block(data: bytes) -> list[dict]:
    return json.loads(b"[" + b",".join(gzip.decompress(data).splitlines()) + b"]")


def write_capture_index(
    captures: DataFrame, index_path: str, entries_per_block: int = ENTRIES_PER_BLOCK
) -> None:
    """Write an index of ``(key, file, offset, length)`` rows to a new directory at ``index_path``."""

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, directory = batches_to_rows(batches), []
        if not (block := list(islice(entries, entries_per_block))):
            return
        blocks_file, sink = shard_files.create(index_path, ".blocks.gz")
        with sink:
            while block:
                key_range = {"first": block[0]["key"], "last": block[-1]["key"]}
                directory.append(
                    {
                        **key_range,
                        "offset": sink.tell(),
                        "length": sink.write(_encode_block(block)),
                    }
                )
                block = list(islice(entries, entries_per_block))
        directory_file, sink = shard_files.create(index_path, ".directory.gz")
        with sink:
            sink.write(_encode_block(directory))
        shard = {
            "first": directory[0]["first"],
            "last": directory[-1]["last"],
            "file": blocks_file,
            "directory": directory_file,
        }
        yield pa.RecordBatch.from_pylist([shard])

    sorted_entries = (
        captures.select(*INDEX_ENTRY_SCHEMA.names)
        .repartitionByRange(*INDEX_ENTRY_SCHEMA.names)
        .sortWithinPartitions(*INDEX_ENTRY_SCHEMA.names)
    )
    shards = sorted_entries.mapInArrow(
        write_partition, "first string, last string, file string, directory string"
    )
    shards.write.parquet(f"{index_path}/shards")


def _filter_by_key_range(
    items: Sequence[dict], min_field: str, max_field: str, key: str, by_prefix: bool
) -> Sequence[dict]:
    """Binary-search sorted key ranges for items that may contain ``key`` or, with ``by_prefix``, any key it prefixes."""
    prefix_length = len(key) if by_prefix else None
    start = bisect_left(items, key, key=lambda item: item[max_field][:prefix_length])
    return items[
        start : bisect_right(
            items, key, lo=start, key=lambda item: item[min_field][:prefix_length]
        )
    ]


def lookup_entries(
    keys: DataFrame, index_path: str, by_prefix: bool = False
) -> DataFrame:
    """Return each index entry that matches ``keys`` once. With ``by_prefix``, treat the lookup keys as prefixes.

    Keys are sorted so each task loads few block directories, then repartitioned by block so each block is read once.
    Only the list of index files, one row per writer task, is collected to the driver.
    """
    spark = keys.sparkSession
    shards = sorted(
        spark.read.parquet(f"{index_path}/shards").toArrow().to_pylist(),
        key=itemgetter("file"),
    )

    def find_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        @lru_cache(maxsize=4)
        def read_directory(filename: str) -> list[dict]:
            with shard_files.open_file(index_path, filename) as file:
                return _decode_block(file.read())

        for lookup in batches_to_rows(batches):
            for shard in _filter_by_key_range(
                shards, "first", "last", lookup["key"], by_prefix
            ):
                for block in _filter_by_key_range(
                    read_directory(shard["directory"]),
                    "first",
                    "last",
                    lookup["key"],
                    by_prefix,
                ):
                    yield {**lookup, **block, "file": shard["file"]}

    def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for (filename, offset, length), lookups in groupby(
            batches_to_rows(batches), itemgetter("file", "offset", "length")
        ):
            with shard_files.open_file(index_path, filename) as file:
                entries = _decode_block(file.read_at(length, offset))
            last_searched_key = None
            for key in map(itemgetter("key"), lookups):
                if not (
                    by_prefix
                    and last_searched_key is not None
                    and key.startswith(last_searched_key)
                ):
                    last_searched_key = key
                    yield from _filter_by_key_range(
                        entries, "key", "key", key, by_prefix
                    )

    schema = from_arrow_schema(INDEX_ENTRY_SCHEMA)
    return (
        keys.select("key")
        .dropna()
        .distinct()
        .orderBy("key")
        .mapInArrow(
            lambda batches: rows_to_batches(find_blocks(batches), INDEX_ENTRY_SCHEMA),
            schema,
        )
        .repartition("file", "offset")
        .sortWithinPartitions("file", "offset", "key")
        .mapInArrow(
            lambda batches: rows_to_batches(read_blocks(batches), INDEX_ENTRY_SCHEMA),
            schema,
        )
    )
