import math
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from seqlake.llm import queries, sql
from seqlake.llm.arrays import arrays_to_row
from seqlake.llm.hard_negatives import MiningConfig, mine_hard_negatives
from seqlake.llm.hilbert import hilbert_keys
from seqlake.llm.tables import SCHEMAS
from seqlake.llm.vector_blocks import BlockStore, Space, Vectors, ScoreWindows
from seqlake.llm.vectors import MAX_SCORE, filter_valid_vectors
from seqlake.sources.row_groups import TableFile
from tests.compare import assert_tables_equal
from tests.llm.corpus import run_duckdb_query, table


def brute_force_negatives(rows, mining=MiningConfig()):
    vectors = [
        (n, [math.floor(256 * x) for x in vector], label) for n, vector, label in rows
    ]
    for index, (anchor_id, anchor, anchor_label) in enumerate(vectors):
        if anchor_id % 10:
            continue
        scored = sorted(
            (-sum(a * b for a, b in zip(anchor, vector)), vec_id, label == anchor_label)
            for vec_id, vector, label in vectors[:index] + vectors[index + 1 :]
        )
        positives = [(n, -score) for score, n, same_label in scored if same_label]
        candidates = [(n, -score) for score, n, same_label in scored if not same_label]
        for positive_id, pos_score in positives[: mining.n_positives]:
            window = range(
                mining.min_percent * pos_score, mining.max_percent * pos_score + 1
            )
            negatives = [(n, score) for n, score in candidates if 100 * score in window]
            for rank, (negative_id, score) in enumerate(
                negatives[: mining.n_negatives], 1
            ):
                yield anchor_id, positive_id, rank, negative_id, pos_score, score


def collect_hard_negatives(spark, rows, **options):
    embeddings = table(spark, SCHEMAS["embeddings"], rows)
    return mine_hard_negatives(embeddings, col("vec_id") % 10 == 0, **options).collect()


@pytest.mark.parametrize(
    ("n_dimensions", "bits"), [(1, 9), (2, 5), (3, 3), (5, 2), (6, 1)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=n_dimensions)))
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert len(set(keys)) == len(cells)
    assert set(np.abs(np.diff(path, axis=0)).sum(axis=1)) == {1}


@pytest.mark.parametrize("mining", [MiningConfig(), MiningConfig(2, 40, 50, 90)])
def test_matches_brute_force_with_many_blocks_and_edge_cases(spark, mining):
    rng = np.random.default_rng(1)
    points = (rng.integers(-3, 4, (600, 3)) / 1024 * 127).tolist()
    rows = [(n, point, n % 7 % 3) for n, point in enumerate(points, -100)]
    rows += [(n, [0.25, 0.25, -0.5], n % 4) for n in range(600, 900)]
    rows += [
        (1000, [], 0),
        (1010, [1.0], 1),
        (1020, [0.0] * 70 + [2.0], 2),
        (1050, [1.0], 99),
    ]
    rows += [*[(1030, [0.5] * 3, -5)] * 2, (1060, [1.0], 98), (1061, [-1.0], 98)]
    rows += [(1040 + n, [2.0**22, 2.0 ** -(7 + n // 2)], n // 2) for n in range(3)]
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf], [-math.inf]]
    invalid_rows = [
        (2000 + 10 * n, vector, 0) for n, vector in enumerate(invalid_vectors)
    ]
    invalid_rows += [(None, [9.0], 0), (3000, [9.0], None)]
    actual = collect_hard_negatives(
        spark, rows + invalid_rows, mining=mining, block_rows=25, batch_anchors=9
    )
    assert Counter(row[:6] for row in actual) == Counter(
        brute_force_negatives(rows, mining)
    )


def test_score_windows_prune_blocks_by_bounds(spark):
    angles = np.random.default_rng(2).uniform(0, 2 * math.pi, 2000)
    points = np.array([np.cos(angles), np.sin(angles)], np.float32).T.tolist()
    rows = [(n, point, n % 3) for n, point in enumerate(points)]
    actual = collect_hard_negatives(spark, rows, block_rows=20, batch_anchors=8)
    assert Counter(row[:6] for row in actual) == Counter(brute_force_negatives(rows))
    assert max(row.n_blocks_read for row in actual) < 15


def test_prunes_blocks_when_intrinsic_dimension_is_low(spark):
    rng = np.random.default_rng(4)
    latent = rng.normal(size=(6000, 3))
    basis = np.linalg.qr(rng.normal(size=(64, 3))).Q
    latent /= np.linalg.norm(latent, axis=1, keepdims=True)
    points = (latent @ basis.T + rng.normal(0, 0.02, (6000, 64))).astype(np.float32)
    ids = [n if n % 300 == 0 else 10 * n + 1 for n in range(6000)]
    rows = [(n, point, n % 7) for n, point in zip(ids, points.tolist())]
    actual = collect_hard_negatives(spark, rows, block_rows=30)
    assert Counter(row[:6] for row in actual) == Counter(brute_force_negatives(rows))
    assert np.mean([row.n_blocks_read for row in actual]) < 20


@pytest.mark.parametrize("size", [1, 2**8, 2**26])
@pytest.mark.parametrize("n_fitted", [1, 3, 200])
def test_score_bounds_hold_for_any_fitting_sample(size, n_fitted):
    rng = np.random.default_rng(5)
    points = rng.integers(-size, size + 1, (200, 2)) @ rng.integers(-2, 3, (2, 40))
    points[::50] = rng.integers(-size, size + 1, (4, 40))
    space = Space.around(points[-n_fitted:].astype(float), scale=1)
    for block in np.split(points, [1, 2, 3, 10, 40]):
        zone_map = pa.record_batch(arrays_to_row(**space.boxes(block.astype(float))))
        (lower,), (upper,) = space.bounds(zone_map, points.astype(float))
        exact = (block @ points.T).astype(object)
        assert (lower <= exact).all() and (exact <= upper).all()


def test_positive_search_reads_only_same_label_blocks_in_high_dimensions(
    spark, tmp_path
):
    points = np.random.default_rng(3).integers(-99, 100, (1000, 64)).astype(float)
    rows = [(n, point, n % 10) for n, point in enumerate(points.tolist())]
    vectors = filter_valid_vectors(
        table(spark, SCHEMAS["embeddings"], rows), label=col("label")
    )
    store = BlockStore(str(tmp_path), Space.of(vectors, scale=1))
    store.write(store.space.in_curve_order(vectors, 1, by_label=True), block_rows=20)
    ids = np.arange(10)
    max_scores = np.full(10, MAX_SCORE)
    anchors = Vectors(points[:10], ids, ids, ids)
    windows = ScoreWindows(ids, -max_scores, max_scores)
    _, n_read = store.search(anchors, windows, k=5, same_label=True)
    assert n_read.tolist() == [5] * 10


def test_search_prunes_zone_map_reads_by_region(spark, tmp_path, monkeypatch):
    angles = np.linspace(0, 2 * math.pi, 2000, endpoint=False)
    points = np.rint(10_000 * np.column_stack([np.cos(angles), np.sin(angles)]))
    rows = [(n, point, 1) for n, point in enumerate(points.tolist())]
    vectors = filter_valid_vectors(
        table(spark, SCHEMAS["embeddings"], rows), label=col("label")
    )
    store = BlockStore(str(tmp_path), Space.around(points, scale=1), region_blocks=10)
    store.write(store.space.in_curve_order(vectors, 2), block_rows=5)
    zone_map_reads, original_take = [], TableFile.take

    def spy_take(file, rows, columns):
        zone_map_reads.append(len(rows) * ("low" in columns))
        return original_take(file, rows, columns)

    monkeypatch.setattr(TableFile, "take", spy_take)
    sentinel = np.array([-1])
    max_scores = np.array([MAX_SCORE])
    anchor = Vectors(points[:1], *[sentinel] * 3)
    window = ScoreWindows(np.array([0]), -max_scores, max_scores)
    top_k, _ = store.search(anchor, window, k=5, same_label=False)
    assert (
        top_k.ids[0].tolist()
        == np.argsort(-points @ points[0], kind="stable")[:5].tolist()
    )
    assert 0 < sum(zone_map_reads) <= 40


def test_score_is_null_on_int64_overflow(spark):
    rows = [(10, [1.0], 0), (11, [1e30], 0), (12, [1e30], 1), (13, [1.0], 1)]
    assert [row[:6] for row in collect_hard_negatives(spark, rows)] == [
        (10, 11, 1, 12, None, None)
    ]


@pytest.mark.parametrize("labels", [[], [0], [0, 0], [0, 1]])
def test_returns_no_rows_when_positive_or_negative_is_missing(spark, labels):
    assert (
        collect_hard_negatives(
            spark, [(n, [1.0], label) for n, label in enumerate(labels)]
        )
        == []
    )


def test_job_matches_reference_sql(spark, given_tables):
    expected = run_duckdb_query(given_tables, sql.HARD_NEGATIVES)
    assert expected.num_rows > 0
    assert_tables_equal(queries.mine_negatives(spark, given_tables), expected)
