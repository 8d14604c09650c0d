"""The URLs in this file are synthetic test data."""

import re

import pytest
from pyspark.sql.functions import col

from riskgrove.llm.queries import URL_RULES, url_verdicts
from riskgrove.llm.url_filter import classify_urls
from riskgrove.sources.tables import local_table
from tests.comparison import assert_same_rows, to_tuples
from tests.llm import made_up_texts as made_up

DEEP_PATH = "/de/" + "x/" * 50_000
# Maps each URL to its expected host, path and matching rule.
URLS = {
    "https://WWW.Example.NET/en/1?q=/de/": (
        "www.example.net",
        "/en/1",
        "example.net/en/",
    ),
    "http://example.net/EN/1": ("example.net", "/EN/1", "net/"),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/"),
    "http://example.net": ("example.net", "", None),
    "http://example.net?x=/en/": ("example.net", "", None),
    "http://example.com:80/de/": ("example.com:80", "/de/", None),
    "http://internet/": ("internet", "/", None),
    "://ÉA.org/fr/a://b\nc#d": ("Éa.org", "/fr/a://b\nc", "org/fr/"),
    f"ftp://a.example.com{DEEP_PATH}": ("a.example.com", DEEP_PATH, "example.com/de/"),
    "example.net/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}
VERDICTS = {None: "allow", **{rule.name: rule.verdict for rule in URL_RULES}}


def create_pages_df(spark, rows):
    return local_table(spark, "page_id bigint, url string, spam boolean", rows)


def test_applies_longest_matching_rule_to_edge_case_urls(spark):
    rows = [*enumerate(URLS), *enumerate(URLS), (None, "")]
    pages_df = made_up.with_conflicting_columns(create_pages_df(spark, rows))
    classified_df = classify_urls(pages_df, URL_RULES)
    assert not made_up.uses_python_workers(classified_df)
    expected = [(page_id, *URLS[url], VERDICTS[URLS[url][2]]) for page_id, url in rows]
    assert_same_rows(classified_df.drop("template", "purity"), expected)


def test_propagates_labels_by_path_template_within_each_host(spark, tiny_slices):
    words = sorted(set(made_up.prose(200).split()))
    labelled_urls = [
        (f"a.test/tag/{word}", i % 20 > 0) for i, word in enumerate(words[:40])
    ]
    for language in ("en", "de", "fr"):
        labelled_urls += [
            (f"a.test/{language}/news/{n}.html", n == 0) for n in range(30)
        ]
        labelled_urls += [
            (f"a.test/{language}/ads/{n}", True if n < 3 else None) for n in range(4)
        ]
    labelled_urls += [(f"a.test/forum/{n}", n % 5 < 2) for n in range(20)]
    labelled_urls += [(f"b.test/tag/{n}", True if n < 2 else None) for n in range(9)]
    expected_by_url = {
        "a.test/tag/unseen": ("/tag/*", 40 / 44, "block"),
        "a.test/de/ads/77": ("/{clean}/ads/{n}", 11 / 13, "block"),
        "a.test/fr/news/4711.html?page=2": ("/{clean}/news/{n}.html", 5 / 94, "allow"),
        "a.test/forum/99": ("/forum/{n}", 10 / 24, "allow"),
        "b.test/tag/99": ("/tag/{n}", 4 / 6, "allow"),
        "c.test/tag/unseen": ("/*/*", 0.5, "allow"),
    }
    rows = [(None, f"https://{url}", is_spam) for url, is_spam in labelled_urls]
    rows += [
        (page_id, f"https://{url}", None) for page_id, url in enumerate(expected_by_url)
    ]
    classified_df = classify_urls(
        create_pages_df(spark, rows), is_bad=col("spam")
    ).filter("page_id IS NOT NULL")
    actual = to_tuples(
        classified_df.orderBy("page_id").select("template", "purity", "verdict")
    )
    assert actual == [pytest.approx(expected) for expected in expected_by_url.values()]


@pytest.mark.parametrize("depth", [8, 3000])
def test_classifies_paths_with_long_common_prefix_separately(spark, depth):
    prefix = "/x" * depth
    rows = [(0, f"https://a.test{prefix}/ads/{n}", True) for n in range(20)]
    rows += [(1, f"https://a.test{prefix}/news/{n}", False) for n in range(20)]
    rows += [
        (2, f"https://a.test{prefix}/a/rare/long/tail", None),
        (3, "https://a.test/x/x", None),
    ]
    classified_df = classify_urls(create_pages_df(spark, rows), is_bad=col("spam"))
    assert sorted(
        set(to_tuples(classified_df.select("page_id", "template", "verdict")))
    ) == [
        (0, prefix + "/ads/{n}", "block"),
        (1, prefix + "/news/{n}", "allow"),
        (2, prefix + "/*/*/*/*", "allow"),
        (3, "/x/x", "allow"),
    ]


def test_sample_page_verdicts_match_url_rules(spark, data_root):
    data_dir, expected = f"{data_root}/sf0.01", []
    for page_id, url, _ in to_tuples(spark.read.parquet(f"{data_dir}/pages.parquet")):
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        matching_rules = [
            rule.name
            for rule in URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        expected.append(
            (page_id, host, path, max(matching_rules, key=len, default=None))
        )
    rows = url_verdicts(spark, data_dir).collect()
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(row.verdict == VERDICTS[row.rule] for row in rows if row.rule)


def test_handles_empty_input(spark):
    assert classify_urls(create_pages_df(spark, []), URL_RULES).collect() == []
