"""Test URL parsing and rule matching against a plain Python reference, and learned templates on held-out URLs."""

import random
import re
from collections import Counter

import pytest

from cinefold.llm import queries
from cinefold.llm.url_filter import UrlRule, fit_templates, classify_urls
from tests.llm.corpus import lowercase_ascii, create_pages_df, read_table_rows


def match_url_rule(url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = lowercase_ascii(host)
    host_rules = [
        rule for rule in queries.URL_RULES if f".{host}".endswith(f".{rule.host}")
    ]
    matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
    longest_match = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return (
        host,
        path,
        longest_match and longest_match.host + longest_match.path,
        longest_match and longest_match.verdict,
    )


def test_url_parts_and_rules_match_brute_force(spark, corpus_dir):
    rows = queries.url_report(spark, corpus_dir).collect()
    expected = Counter(
        (page_id, *match_url_rule(url))
        for page_id, url in read_table_rows(corpus_dir, "pages", "page_id", "url")
    )
    assert Counter((*row[:4], row.rule and row.verdict) for row in rows) == expected
    assert {row.verdict for row in rows} <= {"allow", "block"}


def test_blocks_unseen_urls_matching_bad_templates(spark):
    rng = random.Random(2)

    def make_word():
        return "".join(rng.choices("ghijklmnop", k=7))

    def generate_labeled_urls():
        # Synthetic sites. Each URL is paired with whether its template is bad.
        yield f"http://shop.example/tag/{make_word()}", True
        yield f"http://shop.example/{rng.choice(['news', 'blog', 'help'])}/{rng.randrange(9999)}.html", False
        yield f"http://shop.example/{make_word()}/{rng.randrange(9999)}.html", False
        yield f"http://shop.example/{make_word()}/{rng.randrange(9999)}.html", False
        yield f"http://wiki.example/tag/{make_word()}", False
        yield f"http://wiki.example/tag/{make_word()}/view", False
        yield f"http://wiki.example/tag/{make_word()}/edit", True
        yield f"http://spam.example/{rng.getrandbits(96):x}", True

    labels = [
        (url, is_bad != (rng.random() < 0.08))
        for _ in range(80)
        for url, is_bad in generate_labeled_urls()
    ]
    labels += [("http://new.example/a", True), ("http://unsure.example/a", None)]
    tree = fit_templates(spark.createDataFrame(labels, "url string, bad boolean"))
    held_out = [pair for _ in range(20) for pair in generate_labeled_urls()]
    held_out += [
        (f"http://{host}.example/a", False) for host in ("new", "unsure", "unknown")
    ]
    pages_df = create_pages_df(
        spark, [(page_id, url, None) for page_id, (url, _) in enumerate(held_out)]
    )
    rows = classify_urls(pages_df, tree).orderBy("page_id").collect()
    assert [row.verdict == "block" for row in rows] == [
        is_bad for _, is_bad in held_out
    ]
    assert (rows[0].template, rows[7].template) == ("/tag/*", "/*")
    assert len({row.template for row in rows if row.host == "shop.example"}) <= 3

    rules = [
        UrlRule("allow", "spam.example"),
        UrlRule("allow", "new.example"),
        UrlRule("block", "new.example"),
    ]
    overridden = (
        classify_urls(pages_df, tree, rules).filter("rule IS NOT NULL").collect()
    )
    assert {(row.host, row.verdict) for row in overridden} == {
        ("spam.example", "allow"),
        ("new.example", "block"),
    }


@pytest.mark.parametrize("depth", [5, 300])
def test_templates_distinguish_branches_at_any_depth(spark, depth):
    rng = random.Random(3)

    def make_url(kind):
        # Synthetic site.
        return f"http://deep.example{'/a' * depth}/{kind}/{''.join(rng.choices('ghijklmnop', k=9))}"

    labels = [
        (make_url(kind), kind == "spam") for kind in ("spam", "news") for _ in range(20)
    ]
    tree = fit_templates(spark.createDataFrame(labels, "url string, bad boolean"))
    rows = (
        classify_urls(
            create_pages_df(
                spark, [(1, make_url("spam"), None), (2, make_url("news"), None)]
            ),
            tree,
        )
        .orderBy("page_id")
        .collect()
    )
    assert [(row.verdict, row.template) for row in rows] == [
        ("block", "/*" * depth + "/spam/*"),
        ("allow", "/*" * depth + "/news/*"),
    ]


def test_paths_deeper_than_training_urls_keep_all_segments(spark):
    # Synthetic site.
    labels = [
        (f"http://deep.example/{kind}", kind == "spam")
        for kind in ("spam", "news")
        for _ in range(20)
    ]
    tree = fit_templates(spark.createDataFrame(labels, "url string, bad boolean"))
    row = classify_urls(
        create_pages_df(spark, [(1, "http://deep.example/news/x/y", None)]), tree
    ).first()
    assert (row.verdict, row.template, row.purity) == ("allow", "/news/*/*", None)
