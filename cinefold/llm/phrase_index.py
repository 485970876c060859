"""A positional inverted index over a corpus, with phrase and proximity search.

The index is a single Parquet table, split by document into *segments* of bounded size. Word positions are numbered
consecutively across the documents of a segment. Each segment has two kinds of row:

- per term: ``term``, its ``count`` and ``gaps``, its delta-encoded positions as 32-bit integers;
- per document: a null ``term``, ``id``, the position of its ``first`` word and its word ``count``.

Indexing therefore needs no shuffle, and even the most frequent term's posting list is spread across segments. A search
shuffles only the query terms' posting lists, once for all queries, and each task holds one segment at a time.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.llm import batches as arrays
from cinefold.llm import shard_files
from cinefold.llm.rows import select_id_and_text, get_column_type
from cinefold.sources.scratch import materialize, create_scratch_folder

SEGMENT_BYTES = 12 << 20
# Approximate amount of query text a task holds in memory. Larger query sets are searched block by block.
QUERY_BLOCK_BYTES = 4 << 20
# The query vocabulary is broadcast up to this size. Larger vocabularies use a shuffle join.
BROADCAST_TERM_BYTES = 64 << 20
CANDIDATE_BATCH_SIZE = 1 << 20


def _index_segments(
    batches: Iterable[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch_idx, batch in enumerate(arrays.split_batches(batches, segment_bytes)):
        terms, codes, offsets = arrays.split_words(
            batch["text"], arrays.NOT_ALPHANUMERIC
        )
        positions = np.sort(
            codes.astype(np.int64) << 32 | np.arange(len(codes))
        ).astype("<u4")
        counts = np.bincount(codes, minlength=len(terms))
        posting_offsets = arrays.lengths_to_offsets(counts)
        gaps = np.diff(positions, prepend=np.uint32(0))
        gaps[posting_offsets[:-1]] = positions[posting_offsets[:-1]]
        postings = pa.table(
            {
                "term": terms,
                "count": counts,
                "gaps": arrays.to_binary_array(gaps, posting_offsets),
            }
        )
        documents = pa.table(
            {"id": batch["id"], "first": offsets[:-1], "count": np.diff(offsets)}
        )
        table = pa.concat_tables(
            [postings.sort_by("term"), documents], promote_options="default"
        )
        segment_id = TaskContext.get().partitionId() << 32 | batch_idx
        yield from table.append_column(
            "segment", pa.repeat(segment_id, len(table))
        ).to_batches()


def build_index(
    documents: DataFrame,
    path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Index every word of every row, write the index to ``path`` (which must not exist) and return the stored table.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each row is a separate
    document, even if its id is null or duplicated. Null and empty texts are indexed as documents without words.
    """
    texts = select_id_and_text(documents, id_column, text_column)
    schema = f"term binary, count long, gaps binary, id {get_column_type(texts, 'id')}, first long, segment long"
    index = texts.mapInArrow(
        lambda batches: _index_segments(batches, segment_bytes), schema
    )
    index.write.parquet(path)
    return documents.sparkSession.read.schema(schema).parquet(path)


class _Segment:
    """The posting lists of one segment, merged into a sorted array of ``term_id << 32 | position``."""

    def __init__(self, table: pa.Table):
        postings = table.filter(pc.field("term").is_valid())
        self.documents = table.filter(pc.field("term").is_null()).sort_by("first")
        self.terms = postings["term"].combine_chunks()
        self.counts = postings["count"].to_numpy()
        self.lists = arrays.lengths_to_offsets(self.counts)
        prefix_sums = arrays.lengths_to_offsets(
            arrays.get_bytes_and_offsets(postings["gaps"].combine_chunks())[0].view(
                "<u4"
            )
        )
        self.positions = prefix_sums[1:] - np.repeat(
            prefix_sums[self.lists[:-1]], self.counts
        )
        self._keys = np.append(
            arrays.parent_indices(self.lists) << 32 | self.positions, 1 << 62
        )

    def next_position(
        self, term_ids: np.ndarray, min_positions: np.ndarray
    ) -> np.ndarray:
        """Return each term's first position at or after ``min_positions``, or a value far past the segment if there is none."""
        return self._keys[
            np.searchsorted(self._keys, (term_ids << 32) + min_positions)
        ] - (term_ids << 32)

    def occurrences(
        self, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield ``(phrase index, start, end)`` arrays for all matches. Each phrase is a row of term ids."""
        frequency_order = np.argsort(self.counts[phrases], axis=1)
        rarest_terms = phrases[np.arange(len(phrases)), frequency_order[:, 0]]
        for batch in arrays.slice_by_size(
            self.counts[rarest_terms] * (slop + 1), CANDIDATE_BATCH_SIZE
        ):
            counts = self.counts[rarest_terms[batch]]
            phrase_idx = np.repeat(np.arange(batch.start, batch.stop), counts)
            start = (
                self.positions[
                    arrays.concat_ranges(self.lists[rarest_terms[batch]], counts)
                ]
                - frequency_order[phrase_idx, 0]
            )
            phrase_idx = np.repeat(phrase_idx, slop + 1)
            start = (start[:, None] - np.arange(slop + 1)).ravel()
            phrase_idx = phrase_idx[start >= 0]
            start = start[start >= 0]
            for rank in range(1, phrases.shape[1]):
                offset = frequency_order[phrase_idx, rank]
                within_slop = (
                    self.next_position(phrases[phrase_idx, offset], start + offset)
                    <= start + offset + slop
                )
                phrase_idx = phrase_idx[within_slop]
                start = start[within_slop]
            end = start
            for offset in range(phrases.shape[1]):
                positions = self.next_position(phrases[phrase_idx, offset], end)
                in_order = positions <= start + offset + (slop if offset else 0)
                phrase_idx = phrase_idx[in_order]
                start = start[in_order]
                end = positions[in_order] + 1
            yield phrase_idx, start, end


def _merge_overlapping_spans(
    query_idx: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Merge each query's overlapping spans and return an array with the three rows ``query_idx, start, end``."""
    order = np.lexsort((start, query_idx))
    query_idx, start, max_end = (
        query_idx[order],
        start[order],
        np.maximum.accumulate((query_idx << 32 | end)[order]),
    )
    is_new_span = (query_idx << 32 | start) >= np.concatenate([[0], max_end])[:-1]
    return np.stack(
        [
            query_idx[is_new_span],
            start[is_new_span],
            max_end[np.roll(is_new_span, -1)] & 0xFFFFFFFF,
        ]
    )


def _build_phrase_tables(
    queries: arrays.EncodedWords, window: int
) -> Iterator[np.ndarray]:
    """Yield one table per phrase length, with a row of ``(query index, *word codes)`` per distinct phrase of each query."""
    lengths = np.diff(queries.offsets)
    query_idx = arrays.parent_indices(queries.offsets).astype(np.int32)
    widths = np.minimum(lengths, window)
    for width in np.unique(widths[widths > 0]):
        starts = arrays.concat_ranges(
            queries.offsets[:-1][widths == width], lengths[widths == width] - width + 1
        )
        yield np.unique(
            np.column_stack(
                [query_idx[starts], queries.codes[starts[:, None] + np.arange(width)]]
            ),
            axis=0,
        )


def _search_segment(
    segment: _Segment,
    slop: int,
    query_ids: pa.Array,
    vocabulary: pa.Array,
    tables: list[np.ndarray],
) -> pa.Table:
    doc_starts = segment.documents["first"].to_numpy()
    term_ids = (
        pc.index_in(vocabulary, segment.terms).fill_null(-1).to_numpy().astype(np.int64)
    )
    spans = np.empty((3, 0), np.int64)
    for table in tables:
        candidates = table[(term_ids >= 0)[table[:, 1:]].all(axis=1)]
        for phrase_idx, start, end in segment.occurrences(
            term_ids[candidates[:, 1:]], slop
        ):
            in_one_document = np.searchsorted(
                doc_starts, start, "right"
            ) == np.searchsorted(doc_starts, end - 1, "right")
            matches = np.stack([candidates[phrase_idx, 0], start, end])[
                :, in_one_document
            ]
            spans = _merge_overlapping_spans(*np.hstack([spans, matches]))
    query_idx, start, end = spans
    doc_idx = np.searchsorted(doc_starts, start, "right") - 1
    matches = segment.documents.select(["segment", "first", "id"]).take(doc_idx)
    return pa.table(
        [
            *matches.columns,
            query_ids.take(query_idx),
            start - doc_starts[doc_idx],
            end - doc_starts[doc_idx],
        ],
        [*matches.column_names, "query_id", "start", "end"],
    )


def _total_bytes(df: DataFrame, column: str) -> int:
    return df.agg(
        F.zeroifnull(F.sum(F.octet_length(column) + arrays.ROW_BYTES))
    ).first()[0]


def _query_terms(queries: DataFrame) -> DataFrame:
    """Return the distinct query terms, with a broadcast hint if their measured size is small enough."""

    def extract_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            yield pa.record_batch(
                {
                    "term": arrays.split_words(
                        batch["text"], arrays.NOT_ALPHANUMERIC
                    ).vocabulary
                }
            )

    terms = materialize(
        queries.select("text").mapInArrow(extract_terms, "term binary").distinct()
    )
    return (
        F.broadcast(terms)
        if _total_bytes(terms, "term") <= BROADCAST_TERM_BYTES
        else terms
    )


def _write_blocks(
    queries: DataFrame, window: int, block_bytes: int, folder: str
) -> list[str]:
    """Write each query block's ids, vocabulary and phrase tables from the executors, and return the file names."""

    def write_block(rows: pa.Table) -> pa.Table:
        words = arrays.split_words(
            rows["text"].combine_chunks(), arrays.NOT_ALPHANUMERIC
        )
        parts = [rows["id"].combine_chunks(), words.vocabulary]
        parts += [
            pa.FixedSizeListArray.from_arrays(table.ravel(), table.shape[1])
            for table in _build_phrase_tables(words, window)
        ]
        block = pa.table(
            {
                str(i): pa.ListArray.from_arrays([0, len(part)], part)
                for i, part in enumerate(parts)
            }
        )
        file_name, stream = shard_files.create(folder, ".arrow")
        with stream, pa.ipc.new_file(stream, block.schema) as writer:
            writer.write(block)
        arrays.release_memory()
        return pa.table({"name": [file_name]})

    num_blocks = _total_bytes(queries, "text") // block_bytes + 1
    partitioned = queries.withColumn(
        "block", F.pmod(F.xxhash64("id", "text"), num_blocks)
    ).repartition(num_blocks, "block")
    return [
        row.name
        for row in partitioned.groupBy("block")
        .applyInArrow(write_block, "name string")
        .collect()
    ]


def _read_block(
    folder: str, file_name: str
) -> tuple[pa.Array, pa.Array, list[np.ndarray]]:
    with shard_files.open_file(folder, file_name) as file:
        query_ids, vocabulary, *tables = (
            column.flatten() for column in pa.ipc.open_file(file).get_batch(0).columns
        )
    return (
        query_ids,
        vocabulary,
        [table.flatten().to_numpy().reshape(len(table), -1) for table in tables],
    )


def find_phrases(
    index: DataFrame,
    queries: DataFrame,
    window: int,
    slop: int = 0,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Find occurrences of any ``window`` consecutive words of each ``(id, text)`` query. Shorter queries must match in full.

    With ``slop`` 0, only exact phrases match. Otherwise the words must appear in order with at most ``slop`` other
    words among them, and each match ends as early as possible. Candidates come from the posting list of a phrase's
    rarest term and are intersected with the offset-adjusted posting lists of the other terms, rarest first.

    Returns ``id``, ``query_id`` as a string, and the matched word range ``[start, end)``, with each query's
    overlapping matches merged. ``segment`` and ``first`` identify the document even if ids are duplicated. Queries are
    deduplicated, and a query without words matches nothing.
    """
    if window < 1 or slop < 0:
        raise ValueError("window must be positive and slop must not be negative")
    spark = index.sparkSession
    schema = f"segment long, first long, id {get_column_type(index, 'id')}, query_id string, start long, end long"
    valid_queries = queries.select(
        F.col("id").cast("string"), F.col("text").cast("binary")
    ).dropna(subset="text")
    valid_queries = materialize(valid_queries.distinct())
    documents = index.filter(F.col("term").isNull() & (F.col("count") > 0))
    segments = (
        index.join(_query_terms(valid_queries), "term", "left_semi")
        .unionByName(documents)
        .groupBy("segment")
    )
    folder = create_scratch_folder(spark, "queries")
    path = folder.path
    file_names = _write_blocks(valid_queries, window, block_bytes, folder.path)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = _Segment(pa.Table.from_batches(batches))
        for file_name in file_names:
            yield from _search_segment(
                segment, slop, *_read_block(path, file_name)
            ).to_batches()
        arrays.release_memory()

    matches = materialize(segments.applyInArrow(search, schema))
    folder.discard()
    return matches


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return ``segment``, ``first``, ``id`` and ``n_words`` for each document. ``first`` is null if it has no words."""
    first_position = F.when(F.col("count") > 0, F.col("first")).alias("first")
    return index.filter(F.col("term").isNull()).select(
        "segment", first_position, "id", F.col("count").alias("n_words")
    )
