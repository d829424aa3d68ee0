import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from seqlake.llm import packing, queries
from seqlake.llm.packing_plan import plan_sequences
from seqlake.llm.tokenizing import Encoder, read_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_input_rows,
    random_text,
    table,
)

FRAGMENTS = [*"ab1.é日😀 \n\t\r\x85\xa0 　'", "  ", "'s", "the", "<|endoftext|>"]
TEXTS = (
    st.none() | st.text(max_size=9) | st.lists(st.sampled_from(FRAGMENTS)).map("".join)
)


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_tokenizer())


def reference_chunks(rows, capacity):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = range(len(ids), 0, -capacity)[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def count_sequences(packed_rows, capacity):
    lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert max(lengths.values()) <= capacity and set(lengths) == set(
        range(len(lengths))
    )
    return len(lengths)


def count_planned_sequences(histogram, **options):
    plan = plan_sequences(histogram, **options)
    planned_histogram = np.zeros_like(histogram)
    for pattern, count in plan:
        assert count > 0 and 0 < sum(n * n_chunks for n, n_chunks in pattern) < len(
            histogram
        )
        for length, n_chunks in pattern:
            planned_histogram[length] += n_chunks * count
    assert planned_histogram.tolist() == histogram.tolist()
    return sum(count for _, count in plan)


@settings(max_examples=300, deadline=None)
@for_all(st.lists(TEXTS, max_size=6))
def test_cached_word_encoding_matches_full_text_encoding(encoder, texts):
    ids, offsets = encoder.encode(pa.array(["sliced off", *texts], pa.string())[1:])
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts
    ]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    other_encoder = Encoder(
        read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )
    ids, offsets = other_encoder.encode(pa.array([None, "Two  Words"]))
    assert (
        ids.tolist()
        == other_encoder.tokenizer.encode("Two  Words", add_special_tokens=False).ids
    )
    assert offsets.tolist() == [0, 0, len(ids)]


@settings(max_examples=60, deadline=None)
@for_all(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**11]), min_size=1, max_size=30)
)
def test_plan_preserves_chunk_length_histogram(counts):
    count_planned_sequences(np.array([0, *counts]), n_pricings=5)


def test_plan_is_near_optimal_on_best_fit_decreasing_worst_case():
    """Best-fit decreasing needs 11/9 of the optimal number of sequences on this input."""
    histogram = np.zeros(101, np.int64)
    histogram[[51, 27, 26, 23]] = 6000, 6000, 6000, 12000
    assert count_planned_sequences(histogram) <= 9005


def test_plan_approaches_volume_lower_bound_without_short_chunks():
    lengths = np.random.default_rng(0).integers(200, 520, 100_000)
    assert (
        count_planned_sequences(np.bincount(lengths, minlength=1025))
        < 1.005 * lengths.sum() / 1024
    )


def test_packing_round_trips_edge_case_documents(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (20, random_text(1, 3000)),
        *[(21, "copy")] * 200,
    ]
    rows += [(30 + n, " a" * n) for n in (14, 15, 16, 31, 32)]
    packed_df = packing.pack_pieces(
        packing.tokenize_into_pieces(make_documents_df(spark, rows), 16, end_id=2), 16
    )
    packed_rows = packed_df.collect()
    assert Counter(row[:5] for row in packed_rows) == Counter(
        reference_chunks(rows, 16)
    )
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_sequences(packed_rows, 16)
    for row in packed_rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset : 4 * (row.offset + row.length)] == row.ids
        assert (row.doc_id, row.offset) in zip(sequence.doc_ids, sequence.offsets)


def test_unpackable_chunks_are_kept_with_null_sequence_id(spark):
    chunks_df = table(spark, "length int", [(None,), (0,), (9,), (8,)])
    packed_rows = (
        packing.pack_pieces(chunks_df, 8)
        .select("length", "sequence_id", "row")
        .collect()
    )
    assert set(packed_rows) == {
        (n, 0 if n == 8 else None, "extra") for n in (None, 0, 9, 8)
    }


def test_empty_table(spark):
    assert packing.pack_pieces(
        packing.tokenize_into_pieces(make_documents_df(spark, []), 8, 2), 8
    ).isEmpty()


def test_job_on_sample_corpus(spark, given_tables):
    packed_rows = queries.pack_documents(spark, given_tables).collect()
    rows = [
        (row["doc_id"], row["text"])
        for row in read_input_rows(given_tables, "documents")
    ]
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in reference_chunks(rows, 1024)
    ]
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    assert (
        count_sequences(packed_rows, 1024)
        < 1.005 * sum(row.length for row in packed_rows) / 1024
    )
