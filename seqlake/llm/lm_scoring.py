"""Document scoring with a hidden Markov language model trained on the corpus itself.

Each state emits a symbol, and each symbol emits a word. Frequent words and the end-of-text token
have dedicated symbols. Rare words are bucketed into shared symbols by suffix and weighted within
a bucket by their exact corpus counts. The model therefore covers the full vocabulary, which stays
distributed, while the tables that Baum-Welch estimates and sends to every task are bounded in size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    substring,
    when,
    xxhash64,
)

from seqlake.llm.arrays import (
    binary_array,
    flat_values,
    lengths_to_offsets,
    pack_codes,
    slice_batches,
    unpack_codes,
)
from seqlake.llm.hmm import Hmm
from seqlake.llm.texts import split_words
from seqlake.operators.skew import skew_safe_lookup
from seqlake.storage import map_batches
from seqlake.workspace import Scratch, materialize, shuffle_cleanup

# Symbol keys: suffix buckets start at 0, followed by end-of-text. Frequent words use negative keys.
_N_ENDINGS = 1024
_END_SYMBOL = _N_ENDINGS
_MAX_FREQUENT_WORDS = 2**16 - _N_ENDINGS - 1

_TEXT_COLUMNS = ("doc_id", "held_out", "codes")
_WORD_COLUMNS = ("code", "word", "count")
_BLOCKS_SCHEMA = "block bigint, doc_id bigint, held_out boolean, codes binary, code int, word string, count int"
_SCORE_FIELDS = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double"
)
_ENCODED_SCHEMA = f"{_SCORE_FIELDS}, within_symbols double, symbols binary"


def score_documents(
    documents: DataFrame,
    held_out: Column,
    n_states: int = 8,
    n_iterations: int = 6,
    max_frequent_words: int = 32768,
    block_bytes: int = 16 << 20,
    seed: int = 0,
) -> DataFrame:
    """Train on rows that are not `held_out` and return every row's log10 probability as `score`.

    Tokens are the ASCII-lowercased words followed by an end-of-text token. `base_score` is the
    score under an add-one smoothed unigram model, `n_known` counts the row's in-vocabulary tokens,
    and `train_tokens` is the total number of training tokens. An out-of-vocabulary word is scored
    as the single unknown word of its suffix bucket. A word is frequent if it makes up at least
    `1 / max_frequent_words` of the training tokens, which caps the number of frequent words.

    A null or empty text has only the end-of-text token, and a null `held_out` is treated as false.
    Duplicate rows are all counted. With no training rows, every `base_score` is 0 and all symbols
    are equally likely.
    """
    if not 0 < max_frequent_words <= _MAX_FREQUENT_WORDS:
        raise ValueError(f"max_frequent_words must be from 1 to {_MAX_FREQUENT_WORDS}.")
    texts = documents.select(
        "doc_id",
        "text",
        coalesce(held_out, lit(False)).alias("held_out"),
        monotonically_increasing_id().alias("row"),
    )
    with Scratch(documents.sparkSession) as scratch, shuffle_cleanup(scratch.spark):
        blocks = scratch.keep(
            map_batches(texts, _code_blocks, _BLOCKS_SCHEMA, block_bytes)
        )
        encoded, frequencies = _encode(blocks, max_frequent_words, scratch)
        model = train_hmm(
            encoded.filter("not held_out"), frequencies, n_states, n_iterations, seed
        )
        scores = map_batches(
            encoded, _score_texts, f"{_SCORE_FIELDS}, score double", model
        )
        return materialize(scores)


def train_hmm(
    sequences: DataFrame,
    frequencies: np.ndarray,
    n_states: int,
    n_iterations: int,
    seed: int = 0,
) -> Hmm:
    """Train an HMM on rows of 16-bit `symbols` with Baum-Welch.

    Each iteration computes expected counts per partition and sums them in Spark.
    """
    sequences = sequences.select("symbols")
    model = Hmm.initial(frequencies, n_states, seed)
    for _ in range(n_iterations):
        partial_counts = map_batches(
            sequences, _expect_counts, "cell int, count double", model
        )
        totals = (
            partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
        )
        counts = np.zeros((n_states, 1 + n_states + len(frequencies)))
        counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
        model = Hmm.estimate(counts, frequencies)
    return model


def _code_blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[dict]:
    """Dictionary-encode each block of texts so that each word is looked up only once per block.

    A block has one row per text with its `codes`, and one row per word with its `code` and its
    `count` in the training texts. The empty string marks end-of-text. Codes are assigned by
    descending frequency so that most tokens take two bytes to store and shuffle.
    """
    for batch in slice_batches(batches, "text", block_bytes):
        words, lengths = split_words(pc.ascii_lower(batch["text"]))
        vocabulary = pa.concat_arrays(
            [words.dictionary, pa.array([""], words.dictionary.type)]
        )
        codes = np.insert(
            words.indices.to_numpy(), np.cumsum(lengths), len(words.dictionary)
        )
        frequency_order = np.argsort(-np.bincount(codes), kind="stable")
        vocabulary = vocabulary.take(frequency_order)
        codes = np.argsort(frequency_order)[codes]
        is_held_out = np.repeat(
            batch["held_out"].to_numpy(zero_copy_only=False), lengths + 1
        )
        counts = np.bincount(codes[~is_held_out], minlength=len(vocabulary))
        text_data = (
            batch["doc_id"],
            batch["held_out"],
            pack_codes(codes, lengths_to_offsets(lengths + 1)),
        )
        word_data = np.arange(len(vocabulary)), vocabulary, counts
        for names, values in ((_TEXT_COLUMNS, text_data), (_WORD_COLUMNS, word_data)):
            n_rows = len(values[0])
            null_columns = dict.fromkeys(
                _TEXT_COLUMNS + _WORD_COLUMNS, pa.nulls(n_rows)
            )
            yield null_columns | dict(
                zip(names, values), block=pa.repeat(batch["row"][0], n_rows)
            )


def _encode(
    blocks: DataFrame, max_frequent_words: int, scratch: Scratch
) -> tuple[DataFrame, np.ndarray]:
    """Return the texts encoded as `symbols` with count-based scores, and the symbol frequencies."""
    block_words = blocks.filter("code is not null")
    vocabulary = scratch.keep(_count_words(block_words, max_frequent_words))
    # The vocabulary grows with the corpus, so it is never broadcast.
    entries = skew_safe_lookup(
        block_words.select("block", "code", "word"), vocabulary.hint("merge"), ["word"]
    )
    entries = scratch.keep(entries.drop("word"))
    stats = (
        vocabulary.filter("count > 0")
        .groupBy("symbol")
        .agg(F.sum("count").alias("n_tokens"), F.count("*").alias("n_words"))
        .toArrow()
    )
    symbol_keys = np.union1d(stats["symbol"].to_numpy(), np.arange(_END_SYMBOL + 1))
    n_tokens, n_words = np.zeros((2, len(symbol_keys)), np.int64)
    indices = np.searchsorted(symbol_keys, stats["symbol"].to_numpy())
    n_tokens[indices], n_words[indices] = (
        stats["n_tokens"].to_numpy(),
        stats["n_words"].to_numpy(),
    )

    def encode_block(texts: pa.Table, words: pa.Table) -> pa.Table:
        words = words.sort_by("code")
        count = words["count"].to_numpy()
        key = words["symbol"].to_numpy()
        symbol = np.searchsorted(symbol_keys, key).astype(np.uint16)
        codes, offsets = unpack_codes(texts["codes"].combine_chunks())
        is_suffix = (key >= 0) & (key < _END_SYMBOL)
        conditional_prob = np.where(
            is_suffix, (count + 1) / (n_tokens + n_words + 1)[symbol], 1
        )
        unigram_prob = (count + 1) / (n_tokens.sum() + n_words.sum() + 1)
        return pa.table(
            {
                "doc_id": texts["doc_id"],
                "held_out": texts["held_out"],
                "n_tokens": np.diff(offsets),
                "n_known": np.add.reduceat(
                    (count > 0)[codes], offsets[:-1], dtype=np.int64
                ),
                "train_tokens": np.full(len(texts), n_tokens.sum()),
                "base_score": np.add.reduceat(
                    np.log10(unigram_prob)[codes], offsets[:-1]
                ),
                "within_symbols": np.add.reduceat(
                    np.log10(conditional_prob)[codes], offsets[:-1]
                ),
                "symbols": binary_array(symbol[codes], offsets).cast(pa.binary()),
            }
        )

    texts = blocks.filter("code is null").select("block", *_TEXT_COLUMNS)
    by_block = texts.groupBy("block").cogroup(entries.groupBy("block"))
    encoded = scratch.keep(by_block.applyInArrow(encode_block, _ENCODED_SCHEMA))
    return encoded, (n_tokens + 1) / (n_tokens + 1).sum()


def _count_words(block_words: DataFrame, max_frequent_words: int) -> DataFrame:
    """Sum the `count` of each `word` across all blocks and assign its `symbol`."""
    n_tokens = block_words.agg(F.sum("count")).first()[0] or 1
    count, word = F.sum("count"), col("word")
    symbol = (
        when(word == "", _END_SYMBOL)
        .when(
            count * max_frequent_words >= n_tokens, xxhash64(word).bitwiseOR(-(2**63))
        )
        .otherwise(pmod(xxhash64(substring(word, -3, 3)), lit(_N_ENDINGS)))
    )
    return block_words.groupBy("word").agg(count.alias("count"), symbol.alias("symbol"))


def _expect_counts(batches: Iterator[pa.RecordBatch], model: Hmm) -> Iterator[dict]:
    counts = np.zeros(1)
    for batch in slice_batches(batches, "symbols"):
        symbols, offsets = flat_values(batch["symbols"], np.uint16)
        counts = counts + model.expected_counts(symbols, np.diff(offsets)).ravel()
    cells = np.flatnonzero(counts)
    yield {"cell": cells, "count": counts[cells]}


def _score_texts(batches: Iterator[pa.RecordBatch], model: Hmm) -> Iterator[dict]:
    for batch in slice_batches(batches, "symbols"):
        symbols, offsets = flat_values(batch["symbols"], np.uint16)
        log_likelihoods = model.log10_likelihoods(symbols, np.diff(offsets))
        columns = dict(zip(batch.column_names, batch.columns))
        yield columns | {"score": log_likelihoods + batch["within_symbols"].to_numpy()}
