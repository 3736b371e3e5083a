"""URL rules by hand, and the trees on held-out URLs. All addresses are made up for the tests."""

import math
import re
import string
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from pagepulse.llm.jobs import url_verdicts
from pagepulse.llm.urls import (
    Rule,
    SuffixStatistics,
    UrlModel,
    classify_urls,
    lexical_features,
)
from tests.llm.corpus import with_conflicting_columns, random_words, write_corpus
from tests.support.rows import make_df, get_physical_plan, collect_tuples

LABELLED_URLS_SCHEMA = "url string, blocked boolean"
RULES_SCHEMA = "verdict string, host string, path string"


def labelled_url(seed: int) -> tuple[str, bool]:
    rng, (site, *path) = Random(seed), random_words(3, seed)
    noise = "".join(rng.choices(string.ascii_lowercase + 3 * string.digits, k=14))
    clean_url = f"https://{rng.choice(['', 'www.'])}{site}.example/{'/'.join(path[: rng.randrange(3)])}"
    blocked_urls = [
        clean_url.replace(site, noise, 1),
        clean_url.replace(".example", ".invalid"),
        f"{clean_url}?a=1&b=2&c={seed}&d=4",
    ]
    return (
        (rng.choice(blocked_urls), True)
        if seed % 3 == 0
        else (clean_url + rng.choice(["", "?page=2"]), False)
    )


def test_parses_host_and_path_and_applies_rules(spark, tmp_path):
    cases = {
        "https://WWW.Example.ORG/es/1?x=/en#y": (
            "www.example.org",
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
        "http://example.org/en/21": ("example.org", "/en/21", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://casino.example.com/fr/a://b": (
            "casino.example.com",
            "/fr/a://b",
            "com/fr/",
            "allow",
        ),
        "x://com/de/\n"
        + 50_000 * "é": ("com", "/de/\n" + 50_000 * "é", "com/de/", "block"),
        "http://example.org?/es/": ("example.org", "", None),
        "http://É.example.org:80/es/": ("É.example.org:80", "/es/", None),
        "http://example.com/DE/": ("example.com", "/DE/", None),
        "example.org/es/": ("", "", None),
        "://": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    classified = url_verdicts(
        spark, write_corpus(spark, tmp_path, pages=list(enumerate(cases)))
    )
    assert not re.search("Python|Arrow|UDF|Exchange", get_physical_plan(classified))
    for expected, (_, *actual, _) in zip(
        cases.values(), collect_tuples(classified), strict=True
    ):
        assert tuple(actual[: len(expected)]) == expected and actual[3] in (
            "allow",
            "block",
        )


def test_model_is_accurate_on_held_out_urls(spark):
    training_rows = [
        *map(labelled_url, range(3000)),
        (None, True),
        ("http://a.example", None),
    ]
    model = UrlModel.fit(
        with_conflicting_columns(
            make_df(spark, training_rows, LABELLED_URLS_SCHEMA), "label"
        ),
        sample_rows=1000,
    )
    classified = collect_tuples(
        classify_urls(
            make_df(
                spark, [*map(labelled_url, range(3000, 3600))], LABELLED_URLS_SCHEMA
            ),
            [],
            model,
        )
    )
    assert sum(
        blocked == (verdict == "block") for _, blocked, *_, verdict in classified
    ) >= 0.98 * len(classified)


def test_blocks_only_spam_hosts_when_no_rule_matches_on_sample_data(
    spark, large_sample_dir
):
    verdicts = collect_tuples(
        url_verdicts(spark, large_sample_dir).filter("rule IS NULL"), "host", "verdict"
    )
    expected_blocked = [
        bool(re.search("casino|bets|pills|adult|spam|ads-", host))
        for host, _ in verdicts
    ]
    assert any(expected_blocked) and expected_blocked == [
        verdict == "block" for _, verdict in verdicts
    ]


def test_lexical_features_match_hand_computed_values(spark):
    def entropy(text: str) -> float:
        return -sum(
            count / len(text) * math.log2(count / len(text))
            for count in Counter(text).values()
        )

    url, host = "http://a-1.b.test/x/y%20.PHP?p=1&q=22#z", "a-1.b.test"
    statistics = SuffixStatistics(("test", "/php"), (80, 30), (0, 30), 0.5)
    [features] = spark.range(1).select(lexical_features(F.lit(url), statistics)).first()
    char_features = [len(url), 6 / len(url), entropy(url), 10, 0.1, entropy(host)]
    assert features == pytest.approx(
        [*char_features, 11, 8, 3, 2, 1, 2, 1, 80, 0.1, 30, 0.8]
    )


def test_block_rule_wins_ties_and_other_columns_and_duplicates_are_preserved(spark):
    model = UrlModel.fit(make_df(spark, [], LABELLED_URLS_SCHEMA))
    rules = [Rule("allow", "a.test", "/"), Rule("block", "test", "/xy")]
    urls = make_df(
        spark, [("http://a.test/xy",), ("http://a.test/xy",), (None,)], "url string"
    )
    classified = classify_urls(
        with_conflicting_columns(urls, "parts", "features", "host", "rule"),
        rules,
        model,
    )
    expected = [(None, "allow"), ("test/xy", "block"), ("test/xy", "block")]
    assert collect_tuples(classified, "parts", "features", "rule", "verdict") == [
        ("parts", "features", *row) for row in expected
    ]
    assert classify_urls(urls.limit(0), rules, model).collect() == []
    with pytest.raises(ValueError, match="allow or block"):
        Rule("deny", "test", "/")


def test_rule_table_and_rule_list_match_brute_force(spark):
    rng = Random(2)

    def random_location(min_labels: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "Ab", "test"], k=rng.randint(min_labels, 3))
        )
        return host, "".join(rng.choices(["/", "/é", "/x"], k=rng.randrange(4)))

    def find_best_rule(host: str, path: str) -> tuple[str | None, str]:
        matches = [
            (
                len(host_suffix + path_prefix),
                verdict == "block",
                len(host_suffix),
                host_suffix.lower() + path_prefix,
                verdict,
            )
            for verdict, host_suffix, path_prefix in rules
            if f".{host}".lower().endswith(f".{host_suffix}".lower())
            and path.startswith(path_prefix)
        ]
        return max(matches)[3:] if matches else (None, "allow")

    rules = [(rng.choice(["allow", "block"]), *random_location(2)) for _ in range(150)]
    locations = (
        [random_location(1) for _ in range(600)]
        + 300 * [("a.test", "/x")]
        + [(20_000 * "a." + "test", "/")]
    )
    urls = make_df(
        spark,
        [
            (row_id, "http://" + "".join(location))
            for row_id, location in enumerate(locations)
        ],
        "id int, url string",
    )
    input_df = with_conflicting_columns(urls, "place", "suffix", "rule", "a.b")
    model = UrlModel.fit(make_df(spark, [], LABELLED_URLS_SCHEMA))
    expected = [
        (row_id, "place", *find_best_rule(*location))
        for row_id, location in enumerate(locations)
    ]
    table_result = classify_urls(input_df, make_df(spark, rules, RULES_SCHEMA), model)
    list_result = classify_urls(input_df, [Rule(*rule) for rule in rules], model)
    assert table_result.columns == list_result.columns and not re.search(
        "Python|Cartesian|NestedLoop", get_physical_plan(table_result)
    )
    for classified in (table_result, list_result):
        assert collect_tuples(classified, "id", "place", "rule", "verdict") == expected


def test_handles_malformed_and_empty_rule_tables(spark):
    model = UrlModel.fit(make_df(spark, [], LABELLED_URLS_SCHEMA))
    urls = make_df(
        spark, [(None,), ("http://a.test",), ("http://b.test/",)], "url string"
    )
    malformed_rules = [
        ("block", "a.test", None),
        ("block", None, "/"),
        ("block", "", ""),
        (None, "b.test", ""),
        ("?", "test", ""),
    ]
    rules = with_conflicting_columns(
        make_df(spark, malformed_rules, RULES_SCHEMA), "suffix", "blocks"
    )
    assert [
        rule
        for _, rule in collect_tuples(classify_urls(urls, rules, model), "url", "rule")
    ] == [None, "a.test", None]
    assert collect_tuples(
        classify_urls(urls, rules.limit(0), model), "rule", "verdict"
    ) == 3 * [(None, "allow")]


def test_handles_host_skew_in_blocklist_too_large_to_broadcast(spark):
    rules = spark.range(0, 1_200_000, 2).selectExpr(
        "'block' verdict", "'a.test' host", "'/' || id || '/' path"
    )
    urls = spark.range(3000).selectExpr(
        "id", "'http://www.a.test/' || id || '/page' url"
    )
    classified = classify_urls(
        urls, rules, UrlModel.fit(make_df(spark, [], LABELLED_URLS_SCHEMA))
    )
    assert collect_tuples(classified.filter("verdict = 'block'"), "id") == [
        (row_id,) for row_id in range(0, 3000, 2)
    ]
