import hashlib
import re
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from seqlake.llm import queries, sql
from seqlake.llm.fill_in_middle import (
    InfillingConfig,
    split_contexts,
    apply_fim,
    restore_text,
)
from seqlake.llm.utf8_index import MultibyteIndex
from tests.compare import assert_tables_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_duckdb_query,
    make_documents_df,
    random_text,
)

UNIT_PATTERNS = {
    "token": "[A-Za-z]+|[^A-Za-z]",
    "character": "(?s).",
    "line": "[^\n]*\n|[^\n]+",
}


def reference_infill(doc_id, text, config):
    text = text or ""
    units = re.findall(UNIT_PATTERNS[config.unit], text)
    digest = hashlib.sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    )
    hashes = [
        int(digest.hexdigest()[start : start + 8], 16) for start in range(0, 32, 8)
    ]
    if (
        not text
        or any(m in text for m in config.marks)
        or hashes[2] % 100 >= config.percent
    ):
        return doc_id, len(units), "plain", None, None, text, text
    low, high = sorted(hash_value % (len(units) + 1) for hash_value in hashes[:2])
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    p, s, m = (
        sentinel + part
        for sentinel, part in zip(config.marks, (prefix, suffix, middle))
    )
    is_suffix_first = hashes[3] % 100 < config.suffix_first_percent
    form, output = ("spm", s + p + m) if is_suffix_first else ("psm", p + s + m)
    return doc_id, len(units), form, len(prefix), len(middle), output, text


def reference_contexts(text, max_chars, unit):
    contexts = [""]
    for segment in re.findall(UNIT_PATTERNS[unit], text or ""):
        if contexts[-1] and len(contexts[-1] + segment) > max_chars:
            contexts.append("")
        merged = contexts.pop() + segment
        contexts += [
            merged[start : start + max_chars]
            for start in range(0, len(merged), max_chars)
        ]
    return contexts


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_splits_on_unit_boundaries_and_applies_fim_per_context(spark, unit):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 45,
        "é" * 20,
        "😀" * 21,
        "é😀 line\n" * 2000,
        random_text(1, 300),
    ]
    rows = [*enumerate(texts), (None, "no id " * 9), *[(-5, "same")] * 2]
    config = InfillingConfig(unit)
    contexts_df = split_contexts(make_documents_df(spark, rows), 20, config)
    actual = apply_fim(contexts_df, config, key=["doc_id", "context"])
    expected = [
        (
            doc_id,
            index,
            *reference_infill(
                f"{'' if doc_id is None else doc_id}:{index}", context, config
            )[-2:],
        )
        for doc_id, text in rows
        for index, context in enumerate(reference_contexts(text, 20, unit))
    ]
    actual = actual.select(
        "doc_id", "context", "output", restore_text(config)
    ).collect()
    assert Counter(actual) == Counter(expected)
    assert split_contexts(make_documents_df(spark, []), 20, config).collect() == []


@settings(deadline=None)
@for_all(st.text("ab\x00\x7f\x80é߿ࠀ語￿😀\U0010ffff"))
def test_index_converts_all_offsets_and_stores_only_multibyte_chars(text):
    index = MultibyteIndex(np.frombuffer(text.encode(), np.uint8))
    byte_offsets = [0, *accumulate(len(character.encode()) for character in text)]
    assert index.to_bytes(np.arange(len(byte_offsets))).tolist() == byte_offsets
    assert index.to_chars(np.array(byte_offsets)).tolist() == list(
        range(len(byte_offsets))
    )
    assert len(index) == sum(not character.isascii() for character in text)


@pytest.mark.parametrize(
    "infilling",
    [
        InfillingConfig(),
        InfillingConfig("character", 100, 50, 2),
        InfillingConfig("line", 70, 0, 3, "«", "»", "[é]"),
    ],
)
def test_edge_case_texts_match_reference_and_round_trip(spark, infilling):
    texts = [
        *EDGE_CASE_TEXTS,
        "a<P>b",
        "<M>",
        "<<S<M<P P>S>M>>",
        "@AZ[`az{",
        "\n\né\nx",
        "end",
        "start",
    ]
    rows = [
        *enumerate(texts * 40),
        (None, "no id"),
        *[(-5, "same row")] * 2,
        (2**62, "far"),
    ]
    rows += [
        (-1, "é😀 line\n" * 300_000),
        (-2, "a" * 3_000_000),
        (-3, random_text(1, 5000)),
    ]
    columns = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    actual = apply_fim(make_documents_df(spark, rows), infilling)
    actual = actual.select(*columns, restore_text(infilling), "_cuts").collect()
    assert Counter(actual) == Counter(
        (*reference_infill(*row, infilling), "extra") for row in rows
    )


@pytest.mark.parametrize(
    "options",
    [
        {"unit": "word"},
        *({"prefix_mark": sentinel} for sentinel in ("", "<S>", "##", "[<")),
    ],
)
def test_rejects_unknown_unit_and_ambiguous_sentinels(options):
    with pytest.raises(ValueError):
        InfillingConfig(**options)


def test_empty_table(spark):
    assert apply_fim(make_documents_df(spark, [])).collect() == []


def test_job_matches_reference_sql_without_shuffle(spark, given_tables):
    digests_df = queries.rearrange_for_infilling(spark, given_tables)
    assert_tables_equal(
        digests_df, run_duckdb_query(given_tables, sql.INFILLING_DIGESTS)
    )
    plan = digests_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("find_cuts(") == 1
