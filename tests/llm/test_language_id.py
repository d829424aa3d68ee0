import math
import zlib
from collections import Counter

import pytest
import regex

from seqlake.llm import queries
from seqlake.llm.language_id import identify_languages, train_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_input_rows,
    random_text,
)

ALPHABETS = {"aa": "abcdeé", "bb": "cdefgh", "cc": "абвгде"}
TRAINING_ROWS = [
    (n, random_text(n, 40, letters).title() + ", 12!", lang)
    for lang, letters in ALPHABETS.items()
    for n in range(5)
]


def reference_backoff_model(training_rows, text, max_n=5):
    """Return the back-off model's predicted language and confidence, scoring word by word."""

    def tokenize(text):
        return regex.findall(
            r"\p{L}[\p{L}\p{M}]*", (text or "").replace("İ", "i").lower()
        )

    def features(word, n):
        return (
            [f" {word} "[i : i + n] for i in range(len(word) + 3 - n)] if n else [word]
        )

    counts = {(n, lang): Counter() for n in range(max_n + 1) for lang in ALPHABETS}
    for (n, lang), counter in counts.items():
        texts = (row[1] for row in training_rows if row[2] == lang)
        counter.update(
            f for t in texts for word in tokenize(t) for f in features(word, n)
        )
    costs = {
        key: {f: math.log10(c.total() / c[f]) for f in c} for key, c in counts.items()
    }
    penalty = max(max(cost.values()) for cost in costs.values()) + 1
    totals = Counter(dict.fromkeys(ALPHABETS, 0))
    for word in tokenize(text):
        for n in (0, *range(max_n, 0, -1)):
            if known := [
                f for f in features(word, n) if any(f in costs[n, x] for x in ALPHABETS)
            ]:
                for lang in ALPHABETS:
                    totals[lang] += sum(
                        costs[n, lang].get(f, penalty) for f in known
                    ) / len(known)
                break
    if not tokenize(text):
        return "und", 0
    best = min(totals, key=totals.get)
    damping = math.sqrt(len(tokenize(text)))
    return best, 1 / sum(
        10 ** ((totals[best] - total) / damping) for total in totals.values()
    )


def test_predictions_match_reference_model(spark):
    ignored = [(None, "abc abc", None), (1, None, "aa"), (2, "", "dd")]
    model = train_model(
        make_documents_df(spark, TRAINING_ROWS + TRAINING_ROWS[:2] + ignored)
    )
    unseen = [
        random_text(100 + n, n, letters)
        for letters in ALPHABETS.values()
        for n in (1, 2, 9)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *unseen,
        TRAINING_ROWS[7][1],
        "xyz",
        "cd",
        "abé " * 3000 + "где " * 9000,
    ]
    rows = [*enumerate(texts), (None, "abé"), (None, "abé")]
    predictions = identify_languages(make_documents_df(spark, rows), model).collect()
    assert model.languages == list(ALPHABETS)
    assert [row.doc_id for row in predictions] == [doc_id for doc_id, _ in rows]
    for row, (_, text) in zip(predictions, rows):
        lang, score = reference_backoff_model(TRAINING_ROWS, text)
        assert (row.lang_pred, row.score) == (lang, pytest.approx(score, abs=1e-5))


def test_sampling_limits_model_size_and_keeps_rare_languages(spark):
    majority_rows = [(n, random_text(n, 20, ALPHABETS["aa"]), "aa") for n in range(500)]
    model = train_model(
        make_documents_df(spark, [*majority_rows, (0, "где", "cc")]),
        sample_bytes=2000,
        max_n=2,
    )
    assert model.languages == ["aa", "cc"]
    assert set(model.costs["language"].to_pylist()) == {0, 1}
    assert 100 < len(model.costs) < 300


def test_empty_training_set_predicts_undetermined(spark):
    model = train_model(make_documents_df(spark, []))
    assert identify_languages(
        make_documents_df(spark, [(1, "abc")]), model
    ).collect() == [(1, "und", 0.0)]
    assert identify_languages(make_documents_df(spark, []), model).isEmpty()


def test_training_handles_texts_without_letters(spark):
    documents_df = make_documents_df(
        spark, [(1, "12 !", "aa"), (2, " ", "bb"), (3, "a", None)]
    )
    actual = identify_languages(documents_df, train_model(documents_df)).collect()
    assert actual == [(1, "und", 0.0), (2, "und", 0.0), (3, "aa", 0.5)]


def test_held_out_accuracy_on_sample_corpus(spark, given_tables):
    labels = {
        row["doc_id"]: row["lang"] for row in read_input_rows(given_tables, "documents")
    }
    rows = queries.predict_languages(spark, given_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and sum(correct) >= 0.98 * len(correct)
