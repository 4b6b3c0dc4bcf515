import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quadframes.llm import jobs, neighbours
from quadframes.llm.corpus import bounded_sample
from quadframes.llm.vector_index import build_index, normalize_rows
from tests.support import connect_duckdb, make_df, rows


def vectors(records):
    df = make_df("vec_id long, embedding array<double>", records)
    return df.withColumns(
        {name: F.lit(0) for name in ("list_id", "score", "query_id", "floor")}
    )


def cosine_similarity_matrix(records):
    matrix = normalize_rows(np.array([vector for _, vector in records], float))
    return matrix @ matrix.T


def recall_at_k(actual, records, query_ids, k=5):
    scores = cosine_similarity_matrix(records)
    assert [row[:2] for row in actual] == [
        (n, rank + 1) for n in query_ids for rank in range(k)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    exact_scores = [
        scores[query_id, neighbour_id] for query_id, _, neighbour_id, *_ in actual
    ]
    assert [row[3] for row in actual] == pytest.approx(exact_scores, abs=1e-12)
    np.fill_diagonal(scores, -2)
    true_neighbours = np.argsort(-scores.round(12), axis=1, kind="stable")[:, :k]
    return np.mean([row[2] in true_neighbours[row[0]] for row in actual])


def test_pruning_drops_distant_candidates_early_and_keeps_near_ones():
    rng = np.random.default_rng(0)
    queries = normalize_rows(rng.normal(size=(20, 256)))
    near_vectors = normalize_rows(queries + 0.02 * rng.normal(size=queries.shape))
    candidates = np.vstack([near_vectors, normalize_rows(rng.normal(size=(500, 256)))])
    distance_bounds = ((queries - near_vectors) ** 2).sum(axis=1) * 1.2
    query_indices, candidate_indices, num_comparisons = (
        neighbours.prune_candidate_pairs(
            queries, np.hsplit(candidates, 16), distance_bounds
        )
    )
    assert query_indices.tolist() == candidate_indices.tolist() == list(range(20))
    assert num_comparisons < 0.1 * len(queries) * candidates.size


def test_searches_clustered_and_duplicate_vectors_with_bounded_task_size(monkeypatch):
    monkeypatch.setattr(neighbours, "VECTORS_PER_TASK", 150)
    monkeypatch.setattr(neighbours, "QUERIES_PER_TASK", 20)
    rng = np.random.default_rng(1)
    points = rng.normal(size=(30, 40))[rng.integers(30, size=1500)]
    points = (points + 0.6 * rng.normal(size=points.shape)) * rng.uniform(
        1, 9, (1500, 1)
    )
    points[::3] = points[0]
    records = list(enumerate(points.tolist()))
    index = build_index(vectors(records))
    result = neighbours.nearest_neighbours(
        index, vectors(records[::10]), 5, sample_queries=60
    )
    actual = sorted(rows(result.neighbours))
    assert index.rows.count() == 1500 and result.probes < len(index.centres) / 2
    assert (
        recall_at_k(actual, records, range(0, 1500, 10)) >= 0.95
        and result.recall >= 0.95
    )
    assert [row[2] for row in actual[:5]] == [3, 6, 9, 12, 15]


def test_recall_is_measured_on_queries_held_out_from_probe_tuning():
    records = list(enumerate(np.random.default_rng(2).normal(size=(600, 16)).tolist()))
    queries = vectors(records[::10])
    result = neighbours.nearest_neighbours(
        build_index(vectors(records)), queries, 5, target_recall=0.5, sample_queries=12
    )
    held_out_ids = sorted(
        row[0] for row in rows(bounded_sample(queries, 24, 0, "vec_id"))[12:]
    )
    actual = sorted(row for row in rows(result.neighbours) if row[0] in held_out_ids)
    assert result.recall == pytest.approx(recall_at_k(actual, records, held_out_ids))
    assert result.recall < 1


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k():
    valid_records = [
        (0, [1.0, 0.0]),
        (1, [0.0, 1e-200]),
        (2, [1e200, 1e200]),
        (3, [-2.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    df = vectors(
        [
            *valid_records,
            *valid_records,
            (None, [1.0, 0.0]),
            *enumerate(invalid_vectors, 4),
        ]
    )
    actual = rows(neighbours.nearest_neighbours(build_index(df), df, 5).neighbours)
    assert len(actual) == 12
    assert sorted(actual)[:3] == [
        (0, 1, 2, pytest.approx(0.5**0.5)),
        (0, 2, 1, 0),
        (0, 3, 3, -1),
    ]


@pytest.mark.parametrize("table", [[], [(0, [1.0])]], ids=["empty", "alone"])
def test_returns_no_neighbours_without_candidates(table):
    result = neighbours.nearest_neighbours(
        build_index(vectors(table)), vectors(table), 5
    )
    assert result.neighbours.isEmpty()


def test_recall_on_stored_embeddings(spark, data):
    embeddings = connect_duckdb(data / "sf0.1").sql(
        "SELECT vec_id, embedding FROM embeddings ORDER BY 1"
    )
    embeddings = embeddings.fetchall()
    actual = sorted(rows(jobs.find_neighbours(spark, str(data / "sf0.1"))))
    assert recall_at_k(
        actual, embeddings, range(0, len(embeddings), 50)
    ) == pytest.approx(actual[0][4])
    assert actual[0][4] >= 0.9
