"""Tests for URL filtering: rule matching, with a tree-based classifier for unmatched URLs."""

import random

import pytest

from tests.llm.support import collect_by_id, make_df
from tillstream.llm import queries
from tillstream.llm.url_filter import apply_rules, fit_url_model, classify_urls

URL_SCHEMA = "page_id bigint, url string"
RULE_SCHEMA = "host string, path string, verdict string"
LABELLED_URL_SCHEMA = "url string, blocked boolean"


def test_applies_longest_matching_rule(spark):
    expected = {
        "https://A.Example.ORG/es/1?x#y": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://org/": ("org", "/", "org/", "allow"),
        "http://example.org?u=http://x.com/de/": ("example.org", "", None, None),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, None),
        "://Ä.com/de/\nx": ("Ä.com", "/de/\nx", "com/de/", "block"),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    rules = [*queries.URL_RULES, (None, "/", "block"), ("com", "/de/", "allow")]
    rule_results_df = apply_rules(
        make_df(spark, enumerate(expected), URL_SCHEMA),
        make_df(spark, rules, RULE_SCHEMA),
    )
    actual = collect_by_id(
        rule_results_df.select("page_id", "host", "path", "rule", "verdict")
    )
    assert actual == dict(enumerate(expected.values()))


def generate_labelled_urls(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        name = "".join(rng.choices("aeinrst", k=rng.randint(5, 12)))
        yield f"https://www.{name}.example/news/{name[::-1]}.html", False
        blocked_urls = [
            f"https://www.{name}.invalid/news/{name[::-1]}.html",
            f"https://www.{name}.example/news/{rng.getrandbits(30)}.html",
            f"https://www.{name}.example/news/a.html?a=b&c=d&e=f",
        ]
        yield rng.choice(blocked_urls), True


def test_model_classifies_unseen_urls(spark):
    labelled = [*generate_labelled_urls(1, 400), (None, False), ("x", None)]
    model = fit_url_model(make_df(spark, labelled, LABELLED_URL_SCHEMA))
    urls, blocked = zip(*generate_labelled_urls(2, 200))
    edge_cases = [(None, None), (None, ""), (None, "http://" + "a." * 50_000)]
    rule_results_df = apply_rules(
        make_df(spark, [*enumerate(urls), *edge_cases], URL_SCHEMA),
        make_df(spark, [], RULE_SCHEMA),
    )
    rows = classify_urls(rule_results_df, model).collect()
    assert len(rows) == 403 and all(0 <= row.block_score <= 1 for row in rows)
    predictions = [row for row in rows if row.page_id is not None]
    assert (
        sum((row.verdict == "block") == blocked[row.page_id] for row in predictions)
        >= 390
    )


@pytest.mark.parametrize(
    ("labelled", "verdict"), [([], "allow"), ([("http://a/", True)], "block")]
)
def test_empty_or_single_class_training_set_gives_constant_verdict(
    spark, labelled, verdict
):
    model = fit_url_model(make_df(spark, labelled, LABELLED_URL_SCHEMA))
    rules_df = make_df(spark, [], RULE_SCHEMA)
    for urls in [], [(1, "http://b/")] * 2:
        rows = classify_urls(
            apply_rules(make_df(spark, urls, URL_SCHEMA), rules_df), model
        ).collect()
        assert [row.verdict for row in rows] == [verdict] * len(urls)


def test_url_verdicts_follow_rules_and_model_mostly_agrees(spark, generated):
    rule_verdicts = {host + path: verdict for host, path, verdict in queries.URL_RULES}
    rows = queries.url_verdicts(spark, generated).collect()
    model_verdicts = {
        row: "block" if row.block_score >= 0.5 else "allow" for row in rows
    }
    assert all(
        row.verdict == rule_verdicts.get(row.rule, model_verdicts[row]) for row in rows
    )
    assert sum(row.verdict != model_verdicts[row] for row in rows) < 0.1 * sum(
        bool(x.rule) for x in rows
    )
