"""Test quality rules against reference metrics computed per document in plain Python."""

from collections import Counter

from cinefold.llm import queries
from cinefold.llm.quality import QualityRule, assess_quality, drop_low_quality
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    PROSE,
    collect_multiset,
    documents,
    read_table_rows,
    words,
)


def reference_quality_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(tokens) < 20 or 100 * len(repeated) > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_metrics_match_brute_force(spark, corpus_dir):
    report = queries.quality_report(spark, corpus_dir).collect()
    expected = Counter(
        (doc_id, *reference_quality_metrics(text))
        for doc_id, text in read_table_rows(corpus_dir, "documents", "doc_id", "text")
    )
    assert Counter(tuple(row[:7]) for row in report) == expected
    assert not any(row.kept and row.base_failed for row in report)


def test_each_rule_flags_its_low_quality_example(spark):
    # Synthetic texts, keyed by the rule they violate.
    text_by_rule = {
        "": PROSE,
        "too_short": "The lamp waits.",
        "repeated_passages": f"{PROSE} {PROSE}",
        "word_length": PROSE.replace("keeper", "keeper" * 12),
        "symbols": PROSE.replace("lamp", "$lamp"),
        "stop_words": " ".join(f"word{i}" for i in range(60)),
        "stutter": " ".join(f"the lamp{i} lamp{i} lamp{i}" for i in range(9)),
        "repeated_lines": PROSE.replace(". ", ".\nHome.\nNext.\n"),
        "unfinished_lines": PROSE.replace(".", "\n"),
    }
    rows = (
        assess_quality(documents(spark, enumerate(text_by_rule.values())))
        .orderBy("doc_id")
        .collect()
    )
    assert [",".join(row.broken_rules) for row in rows] == list(text_by_rule)


def test_ratio_bounds_are_inclusive(spark):
    rules = [
        QualityRule("symbols", "n_symbols", per="n_words", at_least=0.3, at_most=0.3)
    ]
    texts = ["# " * n_symbols + "a " * (10 - n_symbols) for n_symbols in (2, 3, 4)]
    assert [
        row.doc_id
        for row in drop_low_quality(documents(spark, enumerate(texts)), rules).collect()
    ] == [1]


def test_filter_preserves_columns_and_matches_report(spark):
    input_df = documents(spark, EDGE_CASE_DOCUMENTS)
    filtered_df = drop_low_quality(input_df)
    assert filtered_df.columns == input_df.columns
    assert collect_multiset(filtered_df.select("doc_id")) == collect_multiset(
        assess_quality(input_df).filter("kept").select("doc_id")
    )
    assert drop_low_quality(input_df, rules=[]).count() == len(EDGE_CASE_DOCUMENTS)


def test_predictions_agree_with_quality_labels(spark, medium_dir):
    predictions = dict(
        queries.quality_report(spark, medium_dir).select("doc_id", "kept").collect()
    )
    labels = read_table_rows(medium_dir, "labels", "doc_id", "quality")
    assert sum(predictions[doc_id] == label for doc_id, label in labels) > 0.95 * len(
        labels
    )


def test_physical_plan_has_no_python_udf_or_shuffle(spark, small_dir, capsys):
    input_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    for result_df in (assess_quality(input_df), drop_low_quality(input_df)):
        result_df.explain()
        plan = capsys.readouterr().out.partition("FileScan")[0]
        assert "Python" not in plan and "Exchange" not in plan
        assert plan.count("regexp_extract_all") == 1
