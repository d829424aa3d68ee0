import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit, pmod, xxhash64

from seqlake.llm import quality, queries
from seqlake.llm.tables import SCHEMAS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_input_rows,
    random_text,
    table,
    split_words,
)


def reference_metrics(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    covered = {
        pos + i
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return (
        len(words),
        len("".join(words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(covered),
        len(words) < 50 or 100 * len(covered) > 50 * len(words),
    )


def text_with_symbols(seed, n_symbols):
    return "#" * n_symbols + random_text(seed, 100)


def test_metrics_match_reference(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab  \n\r#", k=rng.randint(0, 90))) for _ in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x\nx\nx \n \n \nx",
        random_text(1, 49),
        random_text(1, 50),
    ]
    texts += [
        f"{random_text(1, 25)} {random_text(2, n)} {random_text(1, 25)}"
        for n in (49, 50)
    ]
    texts += ["a b " * 50_000, random_text(3, 100_000, "ab")]
    metrics_df = quality.compute_quality_metrics(
        make_documents_df(spark, [(None, text) for text in texts])
    )
    actual = metrics_df.select(*quality.MEASURES, "base_failed").collect()
    assert actual == [reference_metrics(text) for text in texts]


def test_binomial_tail_is_exact(spark):
    cases = [
        (0, 0),
        (0, 86),
        (3, 100),
        (100, 100),
        (900, 20_000),
        (2, 21),
        (21, 42),
        (400, 20_000),
    ]
    tails = table(spark, "k bigint, n bigint", cases).select(
        quality.binomial_tail(col("k"), col("n"), 0.05)
    )
    for (k, n), (actual,) in zip(cases, tails.collect()):
        exact = Fraction(
            sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n
        )
        assert actual == pytest.approx(float(exact), rel=1e-9, abs=0)


def test_binomial_tail_supports_trial_counts_above_max_array_size(spark):
    n = 5_000_000_001
    tails = table(
        spark, "k bigint, n bigint", [(n // 4, n), (n // 2, n), (n, n)]
    ).select(quality.binomial_tail(col("k"), col("n"), 0.5))
    assert [actual for (actual,) in tails.collect()] == pytest.approx(
        [0, 0.5, 1], rel=1e-4
    )


def test_calibrates_cutoffs_per_stratum_only_with_sufficient_labels(spark):
    # Per stratum: (good document count, symbols per 100 words if good, symbols per 100 if bad).
    strata = {"plain": (120, 2, 40), None: (120, 40, 300), "few": (20, 0, 300)}
    rows, labels = [], []
    for stratum, (n_good, good_symbols, bad_symbols) in strata.items():
        for n_symbols in [good_symbols] * n_good + [bad_symbols] * 10:
            labels.append((len(rows), int(n_symbols == good_symbols)))
            rows.append((len(rows), text_with_symbols(len(rows), n_symbols), stratum))
    small_stratum_rows = [row for row in rows if row[2] == "few"]
    rows += small_stratum_rows * 9 + [
        (None, text_with_symbols(0, 40), "plain"),
        (None, None, "plain"),
    ]
    labels += labels * 2 + [(None, 0), (1, None), (2, 0), (9999, 1)]

    metrics_df = quality.compute_quality_metrics(make_documents_df(spark, rows))
    calibration = quality.calibrate_cutoffs(
        metrics_df, table(spark, SCHEMAS["labels"], labels)
    )
    stats = calibration.select(
        "stratum", "n_good", "good_rejected", "bad_rejected"
    ).collect()
    assert set(stats) == {("plain", 120, 0, 10), (None, 120, 0, 10)}
    rejected_df = quality.apply_cutoffs(metrics_df, calibration).filter("not kept")
    assert Counter(
        rejected_df.select("lang", "n_symbols", "worst_rule", "scale").collect()
    ) == {
        ("plain", 40, "symbols_per_word", "extra"): 11,
        (None, 300, "symbols_per_word", "extra"): 10,
        ("plain", 0, None, "extra"): 1,
    }


def test_false_rejection_rate_is_bounded_when_classes_overlap(spark):
    """Good signals are uniform on [0, 1] in all 100 strata, so each cutoff's true risk is known."""
    is_good = col("id") < 40_000
    metrics_df = spark.range(240_000).select(
        col("id").alias("doc_id"),
        (col("id") % 100).alias("lang"),
        lit(False).alias("base_failed"),
        (pmod(xxhash64("id"), lit(1000)) / 1000 + (~is_good).cast("int") / 4).alias(
            "signal"
        ),
        is_good.cast("int").alias("quality"),
    )
    rules = {"signal": ("signal", 0.87)}
    calibration = quality.calibrate_cutoffs(
        metrics_df, metrics_df, max_false_rejection=0.25, rules=rules
    )
    risks = [1 - row.cutoffs.signal for row in calibration.collect()]
    assert len(risks) == 100 and 0.1 < max(risks) <= 0.25


def reference_cutoff(good, bad, alpha):
    """Return the cutoff with the fewest holdout errors among those passing the binomial test.

    Ties are broken by taking the middle cutoff.
    """
    gains, n = {}, len(good)
    for cutoff in quality.SCALES:
        good_rejected, bad_rejected = (
            sum(value > cutoff for value in values) for values in (good, bad)
        )
        p_value = Fraction(
            sum(math.comb(n, i) * 19 ** (n - i) for i in range(good_rejected + 1)),
            20**n,
        )
        if p_value <= alpha:
            gains[cutoff] = bad_rejected - good_rejected
    tied = [cutoff for cutoff, gain in gains.items() if gain == max(gains.values())]
    return tied[len(tied) // 2]


def test_cutoffs_match_reference(spark):
    rng, rows, expected = random.Random(2), [], {}
    for stratum, n_good, shift in (("a", 300, 1.0), ("b", 1500, 1.0), ("c", 200, 4.0)):
        good = [rng.lognormvariate(-1, 0.5) for _ in range(n_good)]
        bad = [rng.lognormvariate(shift - 1, 0.5) for _ in range(600)]
        rows += [(stratum, value, 1) for value in good] + [
            (stratum, value, 0) for value in bad
        ]
        expected[stratum] = reference_cutoff(good, bad, 0.05 / 3)
    schema = (
        "doc_id bigint, base_failed boolean, lang string, signal double, quality int"
    )
    metrics_df = table(
        spark, schema, [(n, False, *row) for n, row in enumerate(rows)], extra=()
    )
    calibration = quality.calibrate_cutoffs(
        metrics_df, metrics_df, rules={"signal": ("signal", 1.0)}
    )
    assert {
        row.stratum: row.cutoffs.signal for row in calibration.collect()
    } == expected


def test_applies_only_base_checks_without_labels(spark):
    labels = table(spark, SCHEMAS["labels"], [])
    calibration = quality.calibrate_cutoffs(
        quality.compute_quality_metrics(make_documents_df(spark, [])), labels
    )
    for rows, expected in (
        ([], []),
        ([(1, text_with_symbols(1, 500)), (2, "short")], [True, False]),
    ):
        result_df = quality.apply_cutoffs(
            quality.compute_quality_metrics(make_documents_df(spark, rows)), calibration
        )
        assert [row.kept for row in result_df.collect()] == expected


def test_job_on_sample_corpus(spark, given_tables):
    by_id = {
        row.doc_id: row
        for row in queries.apply_quality_rules(spark, given_tables).collect()
    }
    for row in read_input_rows(given_tables, "documents"):
        assert by_id[row["doc_id"]][1:7] == reference_metrics(row["text"])
    labelled = [
        (by_id[row["doc_id"]], row["quality"])
        for row in read_input_rows(given_tables, "labels")
    ]
    rejected_labels = [
        label for row, label in labelled if not row.kept and not row.base_failed
    ]
    assert rejected_labels and not any(rejected_labels)
