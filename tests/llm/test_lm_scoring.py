import math
import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from seqlake.llm import lm_scoring, queries
from seqlake.llm.arrays import lengths_to_offsets, pack_codes, unpack_codes
from seqlake.llm.hmm import Hmm
from seqlake.llm.lm_scoring import score_documents, train_hmm
from tests.compare import sort_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_input_rows,
    split_lowercase_words,
    random_text,
    spark_hash,
    table,
)

FREQUENCIES = np.array([0.4, 0.3, 0.2, 0.1])


def random_model():
    return Hmm.estimate(np.random.default_rng(0).gamma(1, 5, (3, 8)), FREQUENCIES)


def flat(sequences):
    return np.concatenate(sequences).astype(np.uint16), np.array(
        [len(s) for s in sequences]
    )


def forward_backward(model, sequence):
    """Return the log10 likelihood and expected counts of a full sequence, computed in log space."""
    log_trans = np.log(model.transition)
    log_emit = np.log(model.emission[:, sequence].T)
    alpha, beta = np.zeros((2, *log_emit.shape))
    alpha[0] = np.log(model.start) + log_emit[0]
    for t in range(1, len(sequence)):
        alpha[t] = np.logaddexp.reduce(alpha[t - 1, :, None] + log_trans) + log_emit[t]
        beta[-t - 1] = np.logaddexp.reduce(log_trans + log_emit[-t] + beta[-t], axis=1)
    log_prob = np.logaddexp.reduce(alpha[-1])
    gamma = np.exp(alpha + beta - log_prob)
    transitions = np.exp(
        alpha[:-1, :, None] + log_trans + (log_emit + beta)[1:, None] - log_prob
    ).sum(axis=0)
    emissions = gamma.T @ (
        np.array(sequence)[:, None] == np.arange(model.emission.shape[1])
    )
    return log_prob / math.log(10), np.hstack([gamma[:1].T, transitions, emissions])


def assert_base_scores(actual, rows):
    """Check the unigram baseline scores for `rows` of (doc_id, text, held_out) tuples."""
    counts = Counter(
        t
        for _, text, held_out in rows
        if not held_out
        for t in [*split_lowercase_words(text), None]
    )
    total, expected = counts.total(), []
    for doc_id, text, held_out in rows:
        freqs = [counts[token] for token in [*split_lowercase_words(text), None]]
        base_score = sum(math.log10((c + 1) / (total + len(counts) + 1)) for c in freqs)
        expected.append(
            (doc_id, held_out, len(freqs), sum(map(bool, freqs)), total, base_score)
        )
    assert len(actual) == len(expected)
    for row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert row[:5] == expected_row[:5] and row.base_score == pytest.approx(
            expected_row[5]
        )
        assert -math.inf < row.score < 0


def test_forward_backward_matches_state_path_enumeration():
    model = random_model()
    sequences = [[0], [1, 2, 3, 0, 1], [3, 3], [2, 0, 1]]
    likelihoods, counts = [], np.zeros((3, 8))
    for sequence in sequences:
        paths = {
            path: model.start[path[0]]
            * math.prod(model.transition[step] for step in pairwise(path))
            * math.prod(model.emission[step] for step in zip(path, sequence))
            for path in product(range(3), repeat=len(sequence))
        }
        likelihoods.append(sum(paths.values()))
        for path, probability in paths.items():
            cells = [(path[0], 0), *((a, 1 + b) for a, b in pairwise(path))]
            for cell in cells + [
                (state, 4 + symbol) for state, symbol in zip(path, sequence)
            ]:
                counts[cell] += probability / likelihoods[-1]
    assert model.log10_likelihoods(*flat(sequences)) == pytest.approx(
        np.log10(likelihoods)
    )
    assert model.expected_counts(*flat(sequences)) == pytest.approx(counts)


def test_long_sequences_preserve_state_without_underflow():
    model = random_model()
    rng = np.random.default_rng(1)
    sequences = [
        rng.integers(4, size=n) for n in (5000, 128, 129, 1, *range(1, 40))
    ] * 13
    expected = []
    for sequence in sequences[:43]:
        alpha = np.log(model.start * model.emission[:, sequence[0]])
        for symbol in sequence[1:]:
            log_probs = alpha[:, None] + np.log(
                model.transition * model.emission[:, symbol]
            )
            alpha = np.logaddexp.reduce(log_probs)
        expected.append(np.logaddexp.reduce(alpha) / math.log(10))
    assert model.log10_likelihoods(*flat(sequences)) == pytest.approx(expected * 13)
    emission_counts = model.expected_counts(*flat(sequences))[:, 4:].sum(axis=0)
    assert emission_counts == pytest.approx(np.bincount(flat(sequences)[0]))


def test_counts_and_training_match_reference_forward_backward(spark):
    rng, model = np.random.default_rng(2), Hmm.initial(FREQUENCIES, 3, seed=0)
    sequences = [
        rng.integers(4, size=n, dtype=np.uint16) for n in (1, 1000, 128, 129, 256, 700)
    ]
    for _ in range(2):
        counts = sum(forward_backward(model, sequence)[1] for sequence in sequences)
        assert model.expected_counts(*flat(sequences)) == pytest.approx(counts)
        model = Hmm.estimate(counts, FREQUENCIES)
    sequences_df = table(
        spark, "symbols binary", [(sequence.tobytes(),) for sequence in sequences]
    )
    trained = train_hmm(sequences_df, FREQUENCIES, n_states=3, n_iterations=2)
    assert all(
        vars(trained)[name] == pytest.approx(value)
        for name, value in vars(model).items()
    )


def test_scores_match_trained_model_likelihoods(spark, monkeypatch):
    models = []

    def spy_train_hmm(*args):
        models.append(train_hmm(*args))
        return models[0]

    monkeypatch.setattr(lm_scoring, "train_hmm", spy_train_hmm)
    rows = [
        (1, "the cat The bobcat " * 50 + "tomcat"),
        (2, None),
        (-1, "the wildcat tomcat sat"),
    ]
    corpus = make_documents_df(spark, rows)
    held_out = col("doc_id") < 0
    actual = score_documents(
        corpus, held_out, n_iterations=1, max_frequent_words=3
    ).collect()

    def hash_suffix(word):
        return spark_hash(word[-3:].encode()) % 1024

    # Symbol 0 is "the", the only frequent word, followed by 1,024 suffix buckets and the end token.
    rare_counts = Counter(
        word for word in split_lowercase_words(rows[0][1]) if word != "the"
    )
    for doc_id, text in rows:
        symbols = [
            0 if word == "the" else 1 + hash_suffix(word)
            for word in split_lowercase_words(text)
        ]
        score, _ = forward_backward(models[0], [*symbols, 1025])
        for word in filter("the".__ne__, split_lowercase_words(text)):
            bucket_counts = [
                count + 1
                for other, count in rare_counts.items()
                if hash_suffix(other) == hash_suffix(word)
            ]
            score += math.log10((rare_counts[word] + 1) / (sum(bucket_counts) + 1))
        assert {row.doc_id: row.score for row in actual}[doc_id] == pytest.approx(score)


def test_packed_codes_round_trip_from_any_row_offset():
    rows = [[2**15, 0, 2**15 - 1], [], [2**30 - 1, 2**16, 2**15 + 1], [7], [2**15]]
    codes = np.array([code for row in rows for code in row])
    packed = pack_codes(codes, lengths_to_offsets([*map(len, rows)]))
    assert [len(row) for row in packed.to_pylist()] == [8, 0, 12, 2, 4]
    for first_row in range(len(rows)):
        actual, offsets = unpack_codes(packed[first_row:])
        assert [actual[start:end].tolist() for start, end in pairwise(offsets)] == rows[
            first_row:
        ]


def test_block_vocabulary_can_exceed_uint16_range(spark):
    texts = [" ".join(f"w{n}" for n in range(0, 70_000, step)) for step in (1, 7, 11)]
    rows = [
        (1, texts[0], False),
        (2, texts[1], False),
        (-1, f"{texts[2]} unseen", True),
    ]
    corpus = make_documents_df(spark, [row[:2] for row in rows])
    assert_base_scores(
        score_documents(corpus, col("doc_id") < 0, n_iterations=1).collect(), rows
    )


def test_training_learns_word_order_and_counts_edge_case_rows(spark):
    rng = random.Random(1)
    texts = [random_text(n, 200, "ab" if n % 2 else "YZ") for n in range(40)]
    ordered = f"{random_text(98, 200, 'ab')} {random_text(99, 200, 'yz')}".split()
    shuffled = rng.sample(ordered, len(ordered))
    rows = [(n, text, False) for n, text in enumerate(texts + EDGE_CASE_TEXTS)]
    rows += [
        (None, "no id", False),
        *[(3, texts[3], False)] * 2,
        (-3, "ab " * 20_000, True),
    ]
    rows += [(-1, " ".join(ordered), True), (-2, " ".join(shuffled), True)]
    corpus = make_documents_df(spark, [row[:2] for row in rows])
    actual = score_documents(corpus, col("doc_id") < 0, block_bytes=5000).collect()
    assert_base_scores(actual, rows)
    by_id = {row.doc_id: row for row in actual}
    assert by_id[-1].score > max(by_id[-2].score, by_id[-1].base_score) + 50


@pytest.mark.parametrize("rows", [[], [(1, "never trained", True), (2, None, True)]])
def test_empty_training_set(spark, rows):
    corpus = make_documents_df(spark, [row[:2] for row in rows])
    assert_base_scores(
        score_documents(corpus, lit(True), n_iterations=1).collect(), rows
    )


def test_job_outperforms_unigram_baseline_on_held_out_documents(spark, given_tables):
    actual = queries.score_with_hmm(spark, given_tables).collect()
    corpus = [
        (row["doc_id"], row["text"])
        for row in read_input_rows(given_tables, "documents")
    ]
    assert_base_scores(
        actual, [(n, text, zlib.crc32(b"%d" % n) % 7 == 2) for n, text in corpus]
    )
    held_out = [row for row in actual if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain / sum(row.n_tokens for row in held_out) > 0.2
