import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg, expr

from perilscope.llm import queries
from perilscope.llm.url_filter import (
    UrlRule,
    UrlModel,
    entropy,
    classify_urls,
    train_url_model,
)
from tests.llm.support import row_multiset, with_conflicting_columns
from tests.support import table

# Synthetic URLs mapped to their expected (host, path, matching rule, rule verdict).
CASES = {
    "https://WWW.Example.ORG/es/Página?x=/en/1#y": (
        "www.example.org",
        "/es/Página",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
    "http://example.org/EN/12": ("example.org", "/EN/12", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://org/": ("org", "/", "org/", "allow"),
    "http://example.org": ("example.org", "", None, None),
    "http://example.org?a/b": ("example.org", "", None, None),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, None),
    "x://É.com/de/http://a.com/fr/\n#": (
        "É.com",
        "/de/http://a.com/fr/\n",
        "com/de/",
        "block",
    ),
    "://a.com/fr/"
    + "long" * 50_000: ("a.com", "/fr/" + "long" * 50_000, "com/fr/", "allow"),
    "https://a.com/fr": ("a.com", "/fr", None, None),
    "example.org/es/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def pages(spark, rows):
    return with_conflicting_columns(
        table(spark, "page_id long, url string", rows),
        "host",
        "path",
        "features",
        "label",
    )


def make_synthetic_url(rng, is_spam):
    """Generate a URL. Spam URLs have a random host or many query parameters, and a different TLD distribution."""
    words = rng.choices(
        ["garden", "news", "river", "market", "library", "weather"], k=3
    )
    has_random_host = is_spam and rng.random() < 0.6
    host = (
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789-", k=14))
        if has_random_host
        else words[0] + words[1]
    )
    tld = rng.choice(
        ["test", "invalid", "invalid"] if is_spam else ["test", "example", "example"]
    )
    num_params = (
        rng.randint(3, 6) if is_spam and not has_random_host else rng.randint(0, 2)
    )
    query = "&".join(f"p{i}={rng.randrange(99)}" for i in range(num_params))
    return f"https://{host}.{tld}/{words[2]}/{rng.randrange(999)}.html?{query}"


def test_tree_model_detects_spam_in_unseen_urls(spark):
    rng = random.Random(0)
    urls = [(make_synthetic_url(rng, i % 3 == 0), i % 3 == 0) for i in range(2400)]
    labelled_df = table(
        spark,
        "url string, blocked boolean",
        [*urls[:1800], (None, True), ("http://a/", None)],
    )
    model = train_url_model(labelled_df, max_rows=600, trees=8)
    assert model.trees.trees[0].depth > 1
    unseen_df = pages(
        spark,
        [
            *((i, urls[i][0]) for i in range(1800, 2400)),
            *((None, url) for url in CASES),
        ],
    )
    predictions = classify_urls(unseen_df, model).collect()
    assert all(0 <= row.block_probability <= 1 for row in predictions) and len(
        predictions
    ) == 600 + len(CASES)
    assert (
        sum(
            (row.verdict == "block") == urls[row.page_id][1]
            for row in predictions
            if row.page_id
        )
        >= 0.95 * 600
    )


def test_unique_path_segment_does_not_leak_label(spark):
    rng = random.Random(1)
    urls = [
        re.sub(r"/[a-z]+/", f"/{i:04d}/", make_synthetic_url(rng, i % 2 == 0))
        for i in range(1600)
    ]
    # Flip about 10% of the labels, so that only a feature with target leakage could fit them all.
    labelled_rows = [
        (url, (i % 2 == 0) != (rng.random() < 0.1)) for i, url in enumerate(urls[:1200])
    ]
    model = train_url_model(
        table(spark, "url string, blocked boolean", labelled_rows), trees=4
    )
    predictions = classify_urls(
        pages(spark, list(enumerate(urls))[1200:]), model
    ).collect()
    assert (
        sum((row.verdict == "block") == (row.page_id % 2 == 0) for row in predictions)
        >= 0.9 * 400
    )


@pytest.mark.parametrize(
    "labels, learned", [([], "allow"), ([("http://a.test/", True)] * 2, "block")]
)
def test_applies_longest_matching_rule_and_falls_back_to_model(
    spark, without_broadcasts, labels, learned
):
    model = train_url_model(table(spark, "url string, blocked boolean", labels))
    rows = [*enumerate(CASES), (None, "http://org/"), (4, "http://org/")]
    classified_df = classify_urls(pages(spark, rows), model, queries.URL_RULES)
    expected = Counter(
        (page_id, *CASES[url][:3], CASES[url][3] or learned) for page_id, url in rows
    )
    assert (
        row_multiset(classified_df, "page_id", "host", "path", "rule", "verdict")
        == expected
    )
    assert classify_urls(pages(spark, []), model).collect() == []


def test_rule_length_ties_prefer_longer_host_then_block(spark):
    rules = [
        UrlRule("block", "test", "/ab"),
        UrlRule("allow", "a.test"),
        UrlRule("allow", "b.test"),
        UrlRule("block", "b.test"),
    ]
    pages_df = pages(spark, [(1, "x://a.test/ab"), (2, "x://b.test/"), (3, "x://c/")])
    classified_df = classify_urls(pages_df, UrlModel({}, 0.5), rules).select(
        "rule", "verdict"
    )
    assert classified_df.collect() == [
        ("a.test/", "allow"),
        ("b.test/", "block"),
        (None, "allow"),
    ]


def test_entropy_is_measured_in_bits_per_character(spark):
    texts_df = table(
        spark, "text string", [("",), ("aaa",), ("abab",), ("a\n😀é",), ("aab",)]
    )
    actual = [row[0] for row in texts_df.select(entropy("text")).collect()]
    assert actual == pytest.approx([0, 0, 1, 2, math.log2(3) - 2 / 3])


def test_query_classifies_every_page_and_model_agrees_with_rules(spark, data_dir):
    classified_df = queries.url_verdicts(spark, data_dir)
    assert row_multiset(classified_df, "page_id") == row_multiset(
        spark.read.parquet(f"{data_dir}/pages.parquet"), "page_id"
    )
    matches_verdict = expr("int((block_probability > 0.5) = (verdict = 'block'))")
    assert (
        classified_df.filter("rule IS NOT NULL").agg(avg(matches_verdict)).first()[0]
        > 0.9
    )
