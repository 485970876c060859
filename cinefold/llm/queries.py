"""Predefined corpus jobs. Each applies one operator to a full table in a data directory and reports on every row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.llm import personal_data, quality, warc
from cinefold.llm.context_mixing import bundle_texts, context_scores, fit_context_model
from cinefold.llm.decontamination import measure_contamination
from cinefold.llm.html_text import extract_text
from cinefold.llm.near_duplicates import near_duplicate_groups
from cinefold.llm.packing import Limits, pack_examples
from cinefold.llm.phrase_index import build_index
from cinefold.llm.token_files import read_token_files, write_token_files
from cinefold.llm.tokenization import SharedTokenizer
from cinefold.llm.unigram import fit_unigrams, unigram_scores
from cinefold.llm.url_filter import UrlRule, fit_templates, classify_urls
from cinefold.sources.scratch import new_scratch_path
from cinefold.sources.tables import repartition_if_small, table_path

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, with columns ``doc_id`` and ``text``."""
    return repartition_if_small(
        spark.read.parquet(table_path(data_dir, "documents")), "doc_id"
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``pages`` table, with columns ``page_id``, ``url`` and ``html``."""
    return repartition_if_small(
        spark.read.parquet(table_path(data_dir, "pages")), "page_id"
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``benchmark`` table, with columns ``item_id`` and ``text``."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's metrics and filter result. ``base_failed`` flags texts that are too short or repetitive."""
    base_rules = F.lit([rule.name for rule in quality.BASE_RULES])
    return quality.assess_quality(read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        F.arrays_overlap("broken_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("broken_rules", ",").alias("broken_rules"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram benchmark overlap: matched word and item counts, and a digest of the item ids."""
    index = build_index(
        read_documents(spark, data_dir), new_scratch_path(spark, "phrases")
    )
    return measure_contamination(index, read_benchmark(spark, data_dir)).select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group, using five-word shingles and a minimum similarity of 0.75."""
    return near_duplicate_groups(read_documents(spark, data_dir))


def url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using ``URL_RULES``, falling back to its path template.

    Training labels are derived from the pages: a page is bad if its visible text fails a quality rule. Blocked
    templates therefore identify the sections of a site that are not worth recrawling.
    """
    pages = read_pages(spark, data_dir)
    quality_df = quality.assess_quality(
        extract_text(pages, id_column="url"), id_column="url"
    )
    return classify_urls(
        pages,
        fit_templates(quality_df.select("url", (~F.col("kept")).alias("bad"))),
        URL_RULES,
    )


def token_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all documents through token files and report each one's offset, token count and checksum."""
    folder = new_scratch_path(spark, "tokens")
    write_token_files(
        read_documents(spark, data_dir),
        folder,
        SharedTokenizer(spark, "word_bpe_49k.json"),
        end_id=1,
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of unobfuscated matches, plus the spans of all matches."""

    def format_spans(spans: Column) -> Column:
        items = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(items, ",")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(unobfuscated_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    unobfuscated_spans = F.filter("spans", lambda span: ~span["disguised"])
    return personal_data.find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, personal_data.PII_TYPES),
        F.sha2(format_spans(unobfuscated_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and formatted visible text of each page."""
    return extract_text(read_pages(spark, data_dir))


def language_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability under context mixing (``score``) and word unigrams (``base_score``).

    Both models are trained on about 80% of the documents. The rest are marked ``held_out`` by a checksum of the id.
    Documents with a null id go to the training set.
    """
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(1)
    documents = read_documents(spark, data_dir).select(
        "doc_id", "text", is_held_out.alias("held_out")
    )
    train_df = documents.filter(~F.col("held_out"))
    unigram_model = fit_unigrams(train_df)
    context_model = fit_context_model(train_df)
    bundled_df = bundle_texts(documents, context_model, "doc_id", "held_out")
    baseline_df = unigram_scores(bundled_df, unigram_model, "row", "doc_id", "held_out")
    return baseline_df.join(context_scores(bundled_df, context_model), "row").select(
        *(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            F.lit(unigram_model.tokens).cast("long").alias("train_tokens"),
        ),
        *("base_score", F.col("log10_probability").alias("score"), "bits_per_byte"),
    )


def archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, look up each URL in its index, and report metadata for the records read back."""
    pages = read_pages(spark, data_dir)
    folder = new_scratch_path(spark, "archive")
    warc.write_archive(pages, folder)
    records = warc.read_records(warc.find_captures(pages, folder), folder)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_pieces(documents: DataFrame) -> DataFrame:
    """Pack documents into 1,024-token sequences and return one row per segment, with its packed token ``ids``.

    Every document token counts towards the loss. Documents are split wherever padding would exceed eight tokens.
    """
    tokenizer = SharedTokenizer(documents.sparkSession, "byte_bpe_50k.json")
    limits = Limits(tokens=1024, segments=256, loss_tokens=1024, padding=8)
    sequences = pack_examples(documents, tokenizer, end_id=0, limits=limits)
    ids = F.substring(
        "input_ids",
        (4 * F.col("offset") + 1).cast("int"),
        (4 * F.col("length")).cast("int"),
    )
    return sequences.select("sequence_id", "input_ids", F.inline("segments")).select(
        *(
            F.col("id").alias("doc_id"),
            "start",
            "length",
            F.crc32(ids).alias("ids_crc32"),
        ),
        *(
            F.col("example_tokens").alias("doc_tokens"),
            "sequence_id",
            "offset",
            ids.alias("ids"),
        ),
    )


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document segment's position in the packed sequences, with a checksum of its token ids."""
    return packed_pieces(read_documents(spark, data_dir)).drop("ids")
