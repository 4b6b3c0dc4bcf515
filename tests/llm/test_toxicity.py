"""Tests for toxicity scoring. The insults are synthetic test data."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from quadframes.llm import boosting, jobs, toxicity
from quadframes.llm.lexicon import Lexicon
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support import connect_duckdb, make_df, rows

LABELS_SCHEMA = "doc_id long, toxic int"


def features(*texts):
    lexicon = Lexicon(["zorg", "blix "], np.array([0.5, 0.25]))
    feature_matrix = toxicity.extract_text_features(
        pa.array(texts, pa.string()), lexicon
    )
    return [dict(zip(toxicity.FEATURES, row, strict=True)) for row in feature_matrix]


def test_features_detect_obfuscation_and_do_not_leak_across_texts():
    insulting, with_lexicon_terms, polite, empty, null = features(
        "YOU utter 1d10t, s.t.u.p.i.d!!",
        "Zorglings blix blixen idiots",
        "you are kind",
        "",
        None,
    )
    expected = {
        "insults": 2,
        "insult_density": 0.5,
        "second_person_nearness": 1 / 3,
        "aimed_weight": 2,
        "capitals_rate": 0.25,
        "punctuation_rate": 2,
        "exclamation_rate": 0.5,
        "disguise_rate": 0.5,
        "disguised_weight": 2,
    }
    assert expected.items() <= insulting.items()
    expected = {
        "insults": 1,
        "strongest_term": 0.5,
        "term_weight": 0.75,
        "aimed_weight": 0,
    }
    assert expected.items() <= with_lexicon_terms.items()
    assert (
        polite["second_person_rate"] == 1 / 3 and polite["second_person_nearness"] == 0
    )
    assert empty == null == features(None)[0] == dict.fromkeys(toxicity.FEATURES, 0)


def test_isotonic_regression_pools_adjacent_violators():
    margins, probabilities = boosting.fit_isotonic_curve(
        np.arange(7.0), np.array([0, 0, 1, 0, 0, 1, 1])
    )
    assert margins.tolist() == [0.5, 3, 5.5] and probabilities.tolist() == [0, 1 / 3, 1]


def test_boosted_trees_learn_feature_interaction_and_are_calibrated():
    rng = np.random.default_rng(0)
    feature_matrix = rng.uniform(size=(12_000, 3))
    probabilities = np.where(
        (feature_matrix[:, 0] > 0.6) & (feature_matrix[:, 1] < 0.5),
        0.9,
        0.2 * feature_matrix[:, 0],
    )
    labels = (rng.uniform(size=len(feature_matrix)) < probabilities).astype(int)
    model = boosting.fit_classifier(
        feature_matrix[:8000], labels[:8000], np.arange(8000) % 3
    )
    assert (
        np.abs(model.scores(feature_matrix[8000:]) - probabilities[8000:]).mean() < 0.04
    )


def test_learns_unknown_stem_without_overfitting_to_duplicated_examples():
    def make_text(n):
        return f"{generate_text(n, 60)} {'grumph' + words(n, 1)[0] if n % 5 == 0 else ''} {generate_text(-n, 9)}"

    duplicated_text = " ".join(f"only{word}" for word in words(0, 30))
    records = [
        (n, make_text(n) if n < 500 else f"{duplicated_text} grumphs {n}")
        for n in range(540)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (n, 1) for n in range(500, 540)
    ]
    labels += [(0, 1), (1, None), (None, 1), (9999, 1), (1000, 0), (1004, 0)]
    records += [
        *make_edge_case_rows(1000),
        (2000, generate_text("long", 120_000) + " grumphest"),
    ]
    model = toxicity.fit_toxicity(documents(records), make_df(LABELS_SCHEMA, labels))
    actual = rows(toxicity.score_toxicity(documents(records), model))
    scores = dict(actual)
    assert len(actual) == len(records) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert [scores[n] >= 0.3 for n in range(400, 500)] == [
        n % 5 == 0 for n in range(400, 500)
    ]
    assert scores[1000] == scores[1001] < 0.3 and scores[1003] < 0.3 <= scores[2000]
    assert sum(term.startswith("only") for term in model.lexicon.terms) <= 1


def test_scores_are_zero_without_training_examples():
    model = toxicity.fit_toxicity(documents([]), make_df(LABELS_SCHEMA, []))
    assert rows(toxicity.score_toxicity(documents([(1, "idiot")]), model)) == [(1, 0)]
    assert toxicity.score_toxicity(documents([]), model).isEmpty()


def test_held_out_f1_is_high_without_label_leakage(spark, data, tmp_path):
    table_paths = {
        name: f"{data}/sf0.1/{name}.parquet" for name in ("documents", "labels")
    }
    actual = collect_by_id(jobs.score_toxicity(spark, table_paths))
    assert all(
        row.held_out == (zlib.crc32(str(n).encode()) % 4 == 2)
        for n, row in actual.items()
    )
    labels = (
        connect_duckdb(data / "sf0.1")
        .sql("SELECT doc_id, toxic FROM labels")
        .fetchall()
    )
    y_true, y_pred = np.array(
        [(toxic, actual[n].predicted) for n, toxic in labels if actual[n].held_out]
    ).T
    assert 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum()) > 0.9
    flipped_labels = make_df(
        LABELS_SCHEMA, [(n, toxic ^ actual[n].held_out) for n, toxic in labels]
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels")
    rescored = collect_by_id(
        jobs.score_toxicity(spark, table_paths | {"labels": f"{tmp_path}/labels"})
    )
    assert [rescored[n].score for n in actual] == pytest.approx(
        [row.score for row in actual.values()]
    )
