"""Tests for URL filtering. All URLs and labels are synthetic."""

import math
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from seqlake.llm import queries, sql
from seqlake.llm.boosting import BoostingParams, train
from seqlake.llm.tables import SCHEMAS
from seqlake.llm.url_filter import (
    LEXICAL_FEATURES,
    UrlModel,
    choose_threshold,
    classify_urls,
    split_urls,
    train_model,
)
from seqlake.llm.url_rules import Rule, match_rules
from tests.compare import assert_tables_equal
from tests.llm.corpus import run_duckdb_query, table

LABELLED_SCHEMA = "url string, is_bad boolean"
# (url, expected host, expected path, expected matching rule)
EDGE_CASE_URLS = [
    (None, "", "", None),
    ("", "", "", None),
    ("example.com/en/", "", "", None),
    ("http://example.com", "example.com", "", None),
    ("http://com/", "com", "/", "com/"),
    ("http://telecom/", "telecom", "/", None),
    (
        "HTTP://A.Example.COM/en/X?a=1&&b#c?d",
        "a.example.com",
        "/en/X",
        "example.com/en/",
    ),
    ("http://example.com/EN/", "example.com", "/EN/", "com/"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/"),
    (
        "http://x.www.example.com/en/",
        "x.www.example.com",
        "/en/",
        "www.example.com/en/",
    ),
    ("http://example.net:80/es/", "example.net:80", "/es/", None),
    ("http://example.net?to=http://example.net/es/", "example.net", "", None),
    ("://É-İ.example.net/fr/\n😀#/", "É-İ.example.net", "/fr/\n😀", "net/fr/"),
    (f"http://{'a.' * 50_000}net/es/", f"{'a.' * 50_000}net", "/es/", "net/es/"),
]


def make_rules_df(spark, rows):
    schema = "verdict string, host string, path string"
    return table(spark, schema, rows, extra=["suffix", "prefix", "rule", "_route"])


def reference_features(url, host, path):
    url = url or ""
    query = url.partition("#")[0].partition("?")[2]
    char_freqs = [count / len(url) for count in Counter(url).values()]
    return (
        len(url),
        len(host),
        len([label for label in host.split(".") if label]),
        host.count("-"),
        len([segment for segment in path.split("/") if segment]),
        len(re.findall("[0-9]", url)) / max(1, len(url)),
        -sum(freq * math.log2(freq) for freq in char_freqs),
        len([parameter for parameter in query.split("&") if parameter]),
        len(query),
    )


def reference_boosting(features, labels, params):
    """Return probabilities from exact greedy boosting, evaluating every split on the raw data."""

    def fit_tree(node_mask, depth):
        def score(mask):
            return gradient[mask].sum() ** 2 / (hessian[mask].sum() + params.l2)

        splits = [
            column <= threshold
            for column in features.T
            for threshold, _ in pairwise(np.unique(column))
        ]
        gains = [
            score(node_mask & split) + score(node_mask & ~split) - score(node_mask)
            for split in splits
        ]
        if depth < params.depth and max(gains) > params.min_gain:
            split = splits[np.argmax(gains)]
            return fit_tree(node_mask & split, depth + 1) + fit_tree(
                node_mask & ~split, depth + 1
            )
        return (
            node_mask
            * -gradient[node_mask].sum()
            / (hessian[node_mask].sum() + params.l2)
        )

    log_odds = np.full(len(labels), math.log(labels.sum() / (~labels).sum()))
    for _ in range(params.n_trees):
        probability = 1 / (1 + np.exp(-log_odds))
        gradient, hessian = probability - labels, probability * (1 - probability)
        log_odds += params.learning_rate * fit_tree(np.ones(len(labels), bool), 0)
    return 1 / (1 + np.exp(-log_odds))


def random_url(rng):
    """Return a random (url, is_bad) pair.

    A bad URL has a generated subdomain, has many tracking parameters, or looks benign but is
    hosted on one of a few bad sites.
    """
    kind = rng.choice(["good", "good", "good", "generated", "tracked", "bad site"])
    word = rng.choice(["news", "garden", "recipes", "history", "maps"])
    site = rng.choice("cf" if kind == "bad site" else "abdegh")
    subdomain = f"{rng.getrandbits(64):x}" if kind == "generated" else "www"
    n_parameters = rng.randint(4, 7) if kind == "tracked" else rng.randint(0, 1)
    query = "&".join(f"p={rng.randint(0, 9)}" for _ in range(n_parameters))
    url = f"https://{subdomain}.site{site}.example/{word}/{rng.randint(1, 999)}?{query}"
    return url, kind != "good"


def test_boosting_matches_exact_greedy_reference_regardless_of_partitioning(spark):
    rng = np.random.default_rng(0)
    params = BoostingParams(n_trees=3, depth=2, min_gain=1.0)
    features = rng.integers(0, 12, (500, 3))
    labels = ((features[:, 0] > 6) & (features[:, 1] < 8)) ^ (
        rng.random(500) < features[:, 2] / 40
    )
    rows = [(*row, label) for row, label in zip(features.tolist(), labels.tolist())]
    train_df = table(spark, "a int, b int, c int, label boolean", rows)
    model = train(train_df, ["a", "b", "c"], "label", params)
    actual = [p for (p,) in train_df.select(model.probability()).collect()]
    assert actual == pytest.approx(
        reference_boosting(features, labels, params), abs=1e-5
    )
    assert train(train_df.repartition(7), ["a", "b", "c"], "label", params) == model


def test_classifies_holdout_urls_accurately_without_python_udfs(spark):
    rng = random.Random(1)
    labelled_rows = list(dict(random_url(rng) for _ in range(2500)).items())
    train_rows = [
        (url, is_bad ^ (rng.random() < 0.05)) for url, is_bad in labelled_rows[500:]
    ]
    model = train_model(
        table(spark, LABELLED_SCHEMA, [*train_rows, (None, True), ("http://a/", None)])
    )
    classified_df = classify_urls(
        table(spark, LABELLED_SCHEMA, labelled_rows[:500]), model
    )
    assert (
        classified_df.filter((col("verdict") == "block") == col("is_bad")).count()
        >= 490
    )
    assert not re.search(
        "Python|MapIn", classified_df._jdf.queryExecution().executedPlan().toString()
    )


def test_edge_case_urls_get_expected_components_features_and_longest_matching_rule(
    spark,
):
    pages_df = table(
        spark, SCHEMAS["pages"], [(None, url) for url, *_ in EDGE_CASE_URLS * 2]
    )
    rows = classify_urls(
        pages_df, train_model(table(spark, LABELLED_SCHEMA, [])), queries.URL_RULES
    ).collect()
    actual = [(row.url, row.host, row.path, row.rule) for row in rows]
    assert Counter(actual) == Counter(EDGE_CASE_URLS * 2)
    for row in rows:
        features = [row[name] for name in LEXICAL_FEATURES]
        assert features == pytest.approx(
            reference_features(row.url, row.host, row.path)
        )
        is_blocked = row.rule in ("example.com/en/", "net/es/", "net/fr/")
        assert (row.verdict, row["_site"]) == (
            "block" if is_blocked else "allow",
            "extra",
        )


def test_suffix_statistics_have_no_target_leakage(spark):
    labelled_df = table(
        spark,
        LABELLED_SCHEMA,
        [(f"http://site{n}.example/", True) for n in range(40)] * 2,
    )
    rules = [Rule("allow", "site1.example"), Rule("block", "site1.example")]
    rows = classify_urls(labelled_df, train_model(labelled_df), rules).collect()
    assert {(row.suffix2_urls, row.suffix2_badness, row.risk) for row in rows} == {
        (0, 0.5, 0.5)
    }
    assert all(40 < row.suffix1_urls < 80 and row.suffix1_badness > 0.9 for row in rows)
    assert {row.host for row in rows if row.verdict == "block"} == {"site1.example"}


def test_rule_table_join_matches_brute_force(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(2)

    def random_host_path(min_labels):
        host = ".".join(
            rng.choices(["a", "b", "ab", "é", ""], k=rng.randint(min_labels, 4))
        )
        return host, "/" + "".join(rng.choices("x/😀", k=rng.randint(0, 4)))

    rules = [
        Rule(rng.choice(["allow", "block"]), *random_host_path(2)) for _ in range(400)
    ]
    host_paths = [random_host_path(1) for _ in range(1500)]
    expected = []
    for host, path in host_paths:
        matches = [
            (len(rule.name), len(rule.host), rule.verdict, rule.name)
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        expected.append((host, path, *max(matches, default=[None] * 4)[2:]))
    assert {verdict for _, _, verdict, _ in expected} == {None, "allow", "block"}

    rule_rows = [
        (v, host.replace("a", "A"), None if path == "/" else path)
        for v, host, path in rules
    ]
    urls_df = split_urls(
        table(spark, "url string", [(f"http://{h}{p}",) for h, p in host_paths])
    )
    matched_df = match_rules(
        urls_df, make_rules_df(spark, [*rule_rows * 2, ("block", None, "/")])
    )
    assert Counter(
        matched_df.select("host", "path", "verdict", "rule").collect()
    ) == Counter(expected)


@pytest.mark.parametrize("rules", [(), queries.URL_RULES])
def test_rule_list_and_rule_table_agree_on_edge_case_urls(spark, rules):
    pages_df = table(
        spark, SCHEMAS["pages"], [(None, url) for url, *_ in EDGE_CASE_URLS * 2]
    )
    model = train_model(table(spark, LABELLED_SCHEMA, []))
    list_results, table_results = (
        Counter(
            classify_urls(pages_df, model, ruleset)
            .select("url", "rule", "verdict")
            .collect()
        )
        for ruleset in (rules, make_rules_df(spark, rules))
    )
    assert list_results == table_results


@pytest.mark.parametrize("verdict", ["deny", None])
def test_invalid_verdict_in_rule_table_raises(spark, verdict):
    with pytest.raises(ValueError, match="verdict"):
        match_rules(
            split_urls(table(spark, LABELLED_SCHEMA, [])),
            make_rules_df(spark, [(verdict, "a")]),
        )


def test_saved_model_round_trips_and_threshold_caps_false_positive_rate(
    spark, tmp_path
):
    rng = random.Random(3)
    urls = (random_url(rng) for _ in range(900))
    noisy_rows = [(url, is_bad ^ (rng.random() < 0.1)) for url, is_bad in urls]
    trained_model = train_model(
        table(spark, LABELLED_SCHEMA, noisy_rows[300:]),
        BoostingParams(n_trees=2, depth=2),
    )
    trained_model.save(str(tmp_path))
    loaded_model = UrlModel.load(spark, str(tmp_path))
    holdout_df = table(spark, LABELLED_SCHEMA, noisy_rows[:300])
    risks, expected_risks = (
        sorted(
            row.risk
            for row in classify_urls(holdout_df, model).filter("not is_bad").collect()
        )
        for model in (loaded_model, trained_model)
    )
    assert loaded_model.trees == trained_model.trees and risks == expected_risks

    threshold = choose_threshold(holdout_df, loaded_model, max_false_share=0.15)
    fpr_at, fpr_below = (
        np.mean(np.array(risks) > cutoff) for cutoff in (threshold, threshold - 0.001)
    )
    assert 0 < fpr_at <= 0.15 < fpr_below
    assert choose_threshold(holdout_df.filter("is_bad"), loaded_model, 0.15) == 1


def test_empty_table(spark):
    empty_df = table(spark, LABELLED_SCHEMA, [])
    assert classify_urls(empty_df, train_model(empty_df)).collect() == []


def test_derives_labels_from_host_keywords_and_reviewed_documents(spark):
    expected = {
        "http://my-casino.example/en/1": True,
        "http://adulthood.example/en/1.html": False,
        "http://a.example/en/2/": True,
        "http://a.example/3?page=1": True,
        "http://a.example/4": None,
        f"http://a.example/{'9' * 30}": None,
        None: None,
    }
    pages_df = table(spark, SCHEMAS["pages"], enumerate(expected))
    labels_df = table(
        spark, SCHEMAS["labels"], [(1, 1, 0), (1, 1, 0), (2, 0), (3, 1, 1), (None,)]
    )
    assert Counter(queries.label_urls(pages_df, labels_df).collect()) == Counter(
        expected.items()
    )


def test_filter_urls_matches_reference_sql(spark, given_tables):
    classified_df = queries.filter_urls(spark, given_tables)
    rule_verdict = when(col("rule").isNotNull(), col("verdict"))
    expected = run_duckdb_query(given_tables, sql.URL_RULE_MATCHES)
    assert_tables_equal(
        classified_df.withColumn("verdict", rule_verdict).drop("risk"), expected
    )
    unmatched_rows = classified_df.filter("rule is null").collect()
    assert unmatched_rows and all(
        (row.verdict == "block") == (row.risk > 0.5) for row in unmatched_rows
    )
