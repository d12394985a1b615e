"""Test rule-based and model-based URL filtering. All URLs are synthetic."""

import random

import pytest

from runrate.llm.recipe import URL_RULES
from runrate.llm.url_filter import (
    ALLOW,
    BLOCK,
    apply_url_rules,
    filter_urls,
    fit_url_model,
)
from runrate.sources.tables import literal_table
from tests.builders import collect_rows


def make_pages(spark, urls):
    return literal_table(spark, "url string", zip(urls))


def make_labelled_urls(spark, rows):
    return literal_table(spark, "url string, verdict string", rows)


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        None: ("", "", None, None),
        "example.org/es/": ("", "", None, None),
        "://": ("", "", None, None),
        "http://Example.ORG/es/1?a=/#b": (
            "example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://a.b.example.org/en/17": (
            "a.b.example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "http://example.org?x=/es/": ("example.org", "", None, None),
        "http://example.org:80/": ("example.org:80", "/", None, None),
        "http://com/de/#/fr/": ("com", "/de/", "com/de/", BLOCK),
        "http://telecom/de/": ("telecom", "/de/", None, None),
        "x://É.com/fr/y://z\n": ("É.com", "/fr/y://z\n", "com/fr/", ALLOW),
    }
    result_df = apply_url_rules(make_pages(spark, cases), URL_RULES)
    assert {url: tuple(rest) for url, *rest in collect_rows(result_df)} == cases


def test_rule_length_ties_are_broken_alphabetically(spark):
    result_df = apply_url_rules(
        make_pages(spark, ["x://a.net/bc"]), {"net/bc": ALLOW, "a.net/": BLOCK}
    )
    assert collect_rows(result_df, "rule", "verdict") == [("a.net/", BLOCK)]


def test_rejects_malformed_rule(spark):
    with pytest.raises(ValueError, match="host/path"):
        apply_url_rules(make_pages(spark, []), {"example.org": BLOCK})


def test_model_classifies_unseen_urls_and_rules_take_precedence(spark):
    rng = random.Random(0)
    topics = {
        BLOCK: ("casino", "pills", "jackpot"),
        ALLOW: ("library", "recipes", "school"),
    }

    def make_example():
        verdict = rng.choice([ALLOW, BLOCK])
        host, path = rng.sample([rng.choice(topics[verdict]), "site"], 2)
        return (
            f"https://{host}{rng.randrange(999)}.test/{path}/{rng.randrange(999)}",
            verdict,
        )

    examples = [make_example() for _ in range(700)]
    model = fit_url_model(make_labelled_urls(spark, examples[:500]), max_examples=300)
    held_out = [*examples[500:], ("https://casino.example/jackpot", ALLOW)]
    result_df = filter_urls(
        make_pages(spark, (url for url, _ in held_out)), {"example/": ALLOW}, model
    )
    assert collect_rows(result_df, "url", "verdict") == held_out


def test_model_without_valid_training_data_allows_all_urls(spark):
    model = fit_url_model(make_labelled_urls(spark, [(None, BLOCK), ("x://a/", None)]))
    result_df = filter_urls(
        make_pages(spark, [None, "", "x://a/" + "é" * 200_000]), {}, model
    )
    assert collect_rows(result_df, "block_probability", "verdict") == [(0.5, ALLOW)] * 3
