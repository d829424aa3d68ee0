import hashlib
import os
import random
import re
from collections import Counter
from tempfile import TemporaryDirectory

import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from pyarrow import fs

from seqlake.llm import queries, repeats
from seqlake.llm.arrays import lengths_to_offsets
from seqlake.llm.collection_bwt import CollectionIndex
from seqlake.llm.repeats import (
    CollectionLayout,
    mark_repeats,
    remaining_bytes,
    remove_repeats,
)
from seqlake.storage import resolve
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_input_rows,
    random_text,
)

STRINGS = st.lists(st.sampled_from(b"\x00aab\xff"), max_size=12).map(bytes)


def reference_remove_repeats(texts, window):
    """Yield each text's repeated byte ranges and the bytes that remain after removing them."""
    encoded = [(text or "").encode() for text in texts]
    hashes = [
        [hash(b[pos : pos + window]) for pos in range(len(b) - window + 1)]
        for b in encoded
    ]
    counts = Counter(digest for text_hashes in hashes for digest in text_hashes)
    for data, text_hashes in zip(encoded, hashes):
        covered = bytearray(len(data))
        for pos, digest in enumerate(text_hashes):
            if counts[digest] > 1:
                covered[pos : pos + window] = b"x" * window
        spans = tuple(run.span() for run in re.finditer(b"x+", covered))
        yield spans, bytes(
            byte for byte, is_covered in zip(data, covered) if not is_covered
        )


@settings(max_examples=200, deadline=None)
@for_all(st.lists(STRINGS, max_size=7), st.sampled_from([1, 3, 8, 1000]))
def test_index_matches_sorted_suffixes(strings, block_length):
    data = b"".join(strings)
    offsets = lengths_to_offsets([len(string) for string in strings])
    with TemporaryDirectory() as index_dir, CollectionIndex(
        index_dir, block_length
    ) as index:
        index.build(np.frombuffer(data, np.uint8), offsets)
        arrays = index.suffixes, index.bwt, index.lcp
        starts, bwt, lcp = (
            [int(v) for block in array.blocks() for v in block] for array in arrays
        )
    starts, bwt = starts[len(strings) :], bwt[len(strings) :]
    suffixes = [
        data[start : min(end for end in offsets if end > start)] for start in starts
    ]
    assert sorted(starts) == list(range(len(data))) and suffixes == sorted(suffixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert lcp == [0] * len(strings) + expected_lcp
    assert all(
        symbol == data[pos - 1]
        for symbol, pos in zip(bwt, starts)
        if pos not in offsets
    )


@pytest.mark.parametrize(
    ("window", "layout"),
    [
        (200, CollectionLayout()),
        (12, CollectionLayout(max_variants=6, collection_strings=50)),
    ],
)
def test_repeated_ranges_match_reference(spark, window, layout):
    rng = random.Random(1)
    passage = random_text(1, 70)
    exact, short = (
        random_text(seed, 99, "klmnop")[:n]
        for seed, n in ((2, window), (3, window - 1))
    )
    text_to_split = random_text(4, 99, "qrstu")[: window + 1]
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * window,
        "b" * (window + 1),
        "xy" * 5000,
        random_text(5, 30_000) + passage,
    ]
    texts += [
        f"{random_text(n, n % 9)}{passage[n % 3 :]}{random_text(-n, 3)}"
        for n in range(10, 70)
    ]
    texts += [f"<{exact}>", f"[{exact}]", f"<{short}>", f"[{short}]"]
    texts += [text_to_split, text_to_split[:5], text_to_split[5:]]
    texts += ["".join(rng.choices("01", k=150)) for _ in range(3)]
    rows = [
        *enumerate(texts),
        *[(None, random_text(6, 60))] * 2,
        (3, random_text(7, 60)),
    ]
    marked_df = mark_repeats(make_documents_df(spark, rows), window, layout)
    actual = marked_df.select("doc_id", "repeats", remaining_bytes(), "key").collect()
    expected = reference_remove_repeats([text for _, text in rows], window)
    assert Counter(
        (n, tuple(spans), remaining, key) for n, spans, remaining, key in actual
    ) == Counter(
        (doc_id, *result, "extra") for (doc_id, _), result in zip(rows, expected)
    )


def test_index_builds_on_remote_filesystem():
    filesystem, index_dir = resolve("mock:///index")
    filesystem.create_dir(index_dir)
    with CollectionIndex("mock:///index") as index:
        index.build(np.frombuffer(b"bananaanna", np.uint8), lengths_to_offsets([6, 4]))
        assert len(filesystem.get_file_info(fs.FileSelector(index_dir))) == 3
        assert set(np.concatenate([*index.repeated_suffixes(3)])) == {1, 3}
    assert filesystem.get_file_info(fs.FileSelector(index_dir)) == []


def test_skewed_anchor_is_extended_but_stays_shorter_than_window(spark, monkeypatch):
    anchor_lengths = []
    original_repeated_spans = repeats._repeated_spans

    def spy_repeated_spans(strings, window, anchor, *args):
        anchor_lengths.append(anchor)
        return original_repeated_spans(strings, window, anchor, *args)

    monkeypatch.setattr(repeats, "_repeated_spans", spy_repeated_spans)
    rng = random.Random(2)
    passage = random_text(1, 70, "klmnop")[:190]
    affixes = ["".join(rng.choices("abcd", k=10)) for _ in range(3000)]
    texts = [
        prefix + passage + suffix for prefix, suffix in zip(affixes[::2], affixes[1::2])
    ]
    actual = sorted(mark_repeats(make_documents_df(spark, enumerate(texts))).collect())
    expected = [spans for spans, _ in reference_remove_repeats(texts, 200)]
    assert [tuple(row.repeats) for row in actual] == expected and any(expected)
    assert anchor_lengths == [96, 190]


def test_very_long_periodic_texts(spark):
    rows = [(1, "=" * 10_000_000), (2, f"<{'so it goes, ' * 850_000}>")]
    cleaned_df = remove_repeats(make_documents_df(spark, rows)).select(
        "doc_id", "text", "repeats"
    )
    assert sorted(cleaned_df.collect()) == [
        (1, "", [(0, 10_000_000)]),
        (2, "<>", [(1, 10_200_001)]),
    ]


def test_removal_leaves_no_partial_utf8_characters(spark):
    # In UTF-8, "é" and "ũ" share their last byte, and the two emoji share their first three.
    rows = [
        (1, "1é shared text 😀2"),
        (2, "3ũ shared text 😁4"),
        (3, None),
        (4, " shared text "),
    ]
    cleaned_df = remove_repeats(make_documents_df(spark, rows), window=10).select(
        "doc_id", "text"
    )
    assert set(cleaned_df.collect()) == {(1, "12"), (2, "34"), (3, None), (4, "")}


def test_empty_table(spark):
    assert remove_repeats(make_documents_df(spark, [])).isEmpty()


def test_job_on_sample_corpus(spark, given_tables):
    rows = read_input_rows(given_tables, "documents")
    expected = []
    for row, (spans, remaining) in zip(
        rows, reference_remove_repeats([row["text"] for row in rows], 200)
    ):
        n_bytes = len(row["text"].encode())
        digest = hashlib.sha256(remaining).hexdigest()
        expected.append(
            (row["doc_id"], n_bytes, n_bytes - len(remaining), len(spans), digest)
        )
    assert sorted(queries.measure_repeats(spark, given_tables).collect()) == sorted(
        expected
    )
