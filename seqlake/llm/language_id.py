"""Language identification by words, backing off to ever shorter character n-grams.

The method is that of Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language
Identification" (2016). Words are runs of letters, in lower case.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    greatest,
    lit,
    log10,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from seqlake.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    slice_batches,
)
from seqlake.llm.texts import split_words
from seqlake.operators.skew import broadcast_lookup_if_small
from seqlake.storage import map_batches
from seqlake.workspace import Scratch

UNDETERMINED = "und"

# The `n` of the features that are whole words.
_WHOLE_WORD = 0
_COUNTS_SCHEMA = "n int, feature bigint, lang string, count bigint"
_PREDICTIONS_SCHEMA = "doc_id bigint, lang_pred string, score double"
_MIN_SAMPLED_DOCUMENTS = 64
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class LanguageModel:
    """`costs` has the `cost`, or negative log10 frequency, of each feature in each `language`.

    A feature is the hash of a word or of `n` characters, and a language an index into `languages`.
    """

    languages: list[str]
    costs: pa.Table


def train_model(
    labelled: DataFrame, sample_bytes: int = 32 << 20, max_n: int = 5
) -> LanguageModel:
    """Count words and n-grams of up to `max_n` characters in rows with a `text` and a `lang`.

    The languages share `sample_bytes` equally. Each takes whole, distinct texts in the order of
    their hashes until its share is reached. This bounds the model, which is broadcast, by about
    `max_n + 1` rows per byte of the sample. Rows with a null language or no text are ignored.
    """
    rows = labelled.select("lang", "text").filter("lang is not null and text != ''")
    with Scratch(labelled.sparkSession) as scratch:
        size = F.sum(octet_length("text")).alias("n_bytes")
        sizes = scratch.keep(rows.groupBy("lang").agg(size, count("*").alias("n_rows")))
        languages = sorted(row.lang for row in sizes.select("lang").collect())
        sample = _draw_sample(rows, sizes, sample_bytes / max(1, len(languages)))
        counts = scratch.keep(
            map_batches(sample, _count_features, _COUNTS_SCHEMA, max_n)
            .groupBy("n", "feature", "lang")
            .agg(F.sum("count").alias("count"))
        )
        totals = scratch.keep(
            counts.groupBy("n", "lang").agg(F.sum("count").alias("total"))
        )
        names = lit(languages).cast("array<string>")
        costs = broadcast_lookup_if_small(counts, totals, ["n", "lang"]).select(
            "n",
            "feature",
            (array_position(names, col("lang")) - 1).cast("int").alias("language"),
            log10(col("total") / col("count")).cast("float").alias("cost"),
        )
        order = [(name, "ascending") for name in ("n", "feature", "language")]
        return LanguageModel(languages, costs.toArrow().sort_by(order))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """`doc_id`, `lang_pred` and a `score` from 0 to 1 for each row, without a shuffle.

    A word that any language knows costs what it costs in each language, or a penalty where it was
    never seen. Any other word costs the mean of its longest n-grams that some language knows. The
    language with the cheapest words wins, and ties go to the first by name. The score is its share
    of the languages' probabilities, tempered because a text's words are not independent.

    A text that is null or has no letter is `UNDETERMINED` with score 0, as is any text for a model
    without languages.
    """
    costs = documents.sparkSession.sparkContext.broadcast(model.costs)
    texts = documents.select("doc_id", "text")
    return map_batches(
        texts, _predict_languages, _PREDICTIONS_SCHEMA, model.languages, costs
    )


def _draw_sample(rows: DataFrame, sizes: DataFrame, share: float) -> DataFrame:
    """About twice a language's share is drawn in place, so that only so much has to be ordered."""
    rate = greatest(2 * share / col("n_bytes"), _MIN_SAMPLED_DOCUMENTS / col("n_rows"))
    draw = shiftrightunsigned(xxhash64("text"), 11) / 2.0**53
    size = octet_length("text")
    reached = F.sum(size).over(Window.partitionBy("lang").orderBy(draw))
    return (
        broadcast_lookup_if_small(rows, sizes, ["lang"])
        .filter(draw < rate)
        .select("lang", "text")
        .distinct()
        .withColumn("before", reached - size)
        .filter(col("before") < share)
    )


def _count_features(batches: Iterator[pa.RecordBatch], max_n: int) -> Iterator[dict]:
    for batch in slice_batches(batches, "text", 2 << 20):
        for lang in batch["lang"].unique():
            tokens, _ = split_words(batch["text"].filter(pc.equal(batch["lang"], lang)))
            words, token_of_word = _extract_words(tokens.dictionary)
            token_counts = np.bincount(tokens.indices.to_numpy())
            word_counts = np.bincount(
                words.indices.to_numpy(), token_counts[token_of_word]
            )
            for n in range(max_n + 1):
                features, word = _features(words.dictionary, n)
                distinct, index = np.unique(features, return_inverse=True)
                yield {
                    "n": np.full(len(distinct), n),
                    "feature": distinct,
                    "lang": pa.repeat(lang, len(distinct)),
                    "count": np.bincount(index, word_counts[word]).astype(np.int64),
                }


def _predict_languages(
    batches: Iterator[pa.RecordBatch], languages: list[str], costs: Broadcast
) -> Iterator[dict]:
    names = np.array([*languages, UNDETERMINED], object)
    scorer = _WordScorer(costs.value, max(1, len(languages)))
    # Costs are held per distinct word and language, so many languages get smaller slices.
    for batch in slice_batches(batches, "text", (64 << 20) // max(16, len(languages))):
        tokens, n_tokens = split_words(batch["text"])
        words, token_of_word = _extract_words(tokens.dictionary)
        word, token = words.indices.to_numpy(), tokens.indices.to_numpy()
        text_of_token = parent_indices(n_tokens)

        def sum_by_text(of_word: np.ndarray) -> np.ndarray:
            of_token = np.bincount(token_of_word, of_word[word], len(tokens.dictionary))
            return np.bincount(text_of_token, of_token[token], len(batch))

        totals = np.array(
            [sum_by_text(cost) for cost in scorer.costs(words.dictionary).T]
        )
        n_words = sum_by_text(np.ones(len(words.dictionary)))
        odds = 10.0 ** ((totals.min(axis=0) - totals) / np.sqrt(np.maximum(n_words, 1)))
        is_decided = (n_words > 0) & bool(languages)
        yield {
            "doc_id": batch["doc_id"],
            "lang_pred": names[np.where(is_decided, totals.argmin(axis=0), -1)],
            "score": np.where(is_decided, 1 / odds.sum(axis=0), 0.0),
        }


class _WordScorer:
    """Inside a task: the cost of words in every language."""

    def __init__(self, costs: pa.Table, n_languages: int):
        n = costs["n"].to_numpy()
        features = costs["feature"].to_numpy()
        starts = run_starts(n, features)
        self._features = features[starts]
        self._rows = np.append(starts, len(n))
        self._edges = np.searchsorted(n[starts], np.arange(n.max(initial=0) + 2))
        self._language = costs["language"].to_numpy()
        self._cost = costs["cost"].to_numpy()
        # What a language has never seen counts as ten times rarer than anything that was seen.
        self._penalty = float(self._cost.max(initial=0)) + 1
        self._n_languages = n_languages

    def costs(self, words: pa.Array) -> np.ndarray:
        costs = np.full((len(words), self._n_languages), self._penalty)
        unscored = np.arange(len(words))
        for n in (_WHOLE_WORD, *range(len(self._edges) - 2, 0, -1)):
            features, word = _features(words.take(unscored), n)
            place, is_known = self._find(n, features)
            word = word[is_known]
            n_rows = self._rows[place + 1] - self._rows[place]
            n_known = np.bincount(word, minlength=len(unscored))
            row = concat_ranges(self._rows[place], n_rows)
            word = np.repeat(word, n_rows)
            saving = (self._penalty - self._cost[row]) / n_known[word]
            cell = unscored[word] * self._n_languages + self._language[row]
            np.subtract.at(costs.reshape(-1), cell, saving)
            unscored = unscored[n_known == 0]
        return costs

    def _find(self, n: int, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of the known features in the model, and which features those are."""
        start, end = self._edges[n : n + 2]
        place = start + np.searchsorted(self._features[start:end], features)
        is_known = place < end
        is_known[is_known] = self._features[place[is_known]] == features[is_known]
        return place[is_known], is_known


def _extract_words(tokens: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words within white-space tokens, and the token that each comes from."""
    parts = pc.split_pattern_regex(pc.utf8_lower(tokens), r"[^\pL\pM]+")
    words = parts.flatten()
    has_letter = pc.match_substring_regex(words, r"\pL")
    token = pc.list_parent_indices(parts).filter(has_letter).to_numpy()
    return words.filter(has_letter).dictionary_encode(), token


def _features(words: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words, or of their n-grams with a space at each end, and the word of each."""
    text = "".join(f" {word} " for word in words.to_pylist())
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64) + 2
    starts = lengths_to_offsets(lengths)[:-1]
    powers = np.cumprod(np.full(max(n, lengths.max(initial=0)), _HASH_BASE, np.uint64))
    if n == _WHOLE_WORD:
        hashes = np.add.reduceat(points * powers[concat_ranges(0, lengths)], starts)
        return hashes.view(np.int64), np.arange(len(words))
    n_grams = np.maximum(lengths - n + 1, 0)
    at = concat_ranges(starts, n_grams)
    return sum(points[at + i] * powers[i] for i in range(n)).view(
        np.int64
    ), parent_indices(n_grams)
