"""Tests for the co-trained quality classifier, including evaluation on held-out labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm.corpus import read_corpus
from footfall.llm.jobs import quality_scores
from footfall.llm.quality_model import (
    VIEW_PENALTIES,
    CoTrainingConfig,
    Logistic,
    co_train,
    extract_document_features,
    score_documents,
)
from footfall.llm.quality_views import FEATURE_VIEWS, build_feature_matrix
from tests.llm.support import (
    make_documents_df,
    edge_case_records,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_df, rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_held_out_labels_are_predicted_with_calibrated_scores(spark, sample_dir):
    scores_df = quality_scores(spark, sample_dir)
    assert scores_df.count() == read_corpus(spark, sample_dir).count()
    held_out_df = scores_df.filter("held_out").join(
        read_corpus(spark, sample_dir, "labels"), "doc_id"
    )
    quality, kept, score = np.array(rows(held_out_df, "quality", "kept", "score")).T
    assert np.mean(kept == quality) > 0.95 > quality.mean()
    assert score.mean() == pytest.approx(quality.mean(), abs=0.04)


def test_content_and_metadata_views_use_disjoint_inputs(odd):
    def collect_features(view, docs_df, *metadata_columns):
        return rows(
            extract_document_features(docs_df, ("source", "lang", *metadata_columns)),
            "doc_id",
            view,
        )

    assert collect_features("metadata", odd) == collect_features(
        "metadata", odd.withColumn("text", F.lit("rewritten"))
    )
    assert collect_features("content", odd) == collect_features(
        "content", odd.withColumn("source", F.lit("moved"))
    )
    assert collect_features("metadata", odd) != collect_features(
        "metadata", odd, "place"
    )


def test_single_round_matches_reference_co_training(spark):
    source_vocabularies = [
        ("good", ["ka", "lo", "mi"]),
        ("farm", ["xx", "$$"]),
        ("farm", ["qq", "zw"]),
    ]
    records = [
        (
            i,
            random_text(i, 40 + i, source_vocabularies[i % 3][1]),
            "en",
            source_vocabularies[i % 3][0],
        )
        for i in range(150)
    ]
    features_df = extract_document_features(make_documents_df(spark, records))
    labels = {i: 1 - i % 3 for i in range(60) if i % 3 < 2}
    labels_df = make_df(spark, LABELS_SCHEMA, labels.items())
    model = co_train(features_df, labels_df, CoTrainingConfig(rounds=1, nominations=10))

    table = features_df.orderBy("doc_id").toArrow()
    features = {view: build_feature_matrix(view, table[view]) for view in FEATURE_VIEWS}
    shuffled_ids = [
        row.doc_id for row in labels_df.orderBy(F.xxhash64("doc_id")).collect()
    ]
    train_labels = {
        i: labels[i] for position, i in enumerate(shuffled_ids) if position % 4 < 3
    }

    def fit_classifier(view, examples):
        targets = np.array(list(examples.values()))
        return Logistic.fit(
            features[view][list(examples)], targets, VIEW_PENALTIES[view]
        )

    log_odds = {
        view: fit_classifier(view, train_labels).log_odds(features[view])
        for view in FEATURE_VIEWS
    }
    threshold = np.log(0.8 / 0.2)
    for teacher, student in (FEATURE_VIEWS, FEATURE_VIEWS[::-1]):
        examples = dict(train_labels)
        for label, sign in enumerate((-1, 1)):
            candidates = np.flatnonzero(
                (sign * log_odds[teacher] >= threshold)
                & (sign * log_odds[student] > -threshold)
            )
            ranked = sorted(
                (-abs(log_odds[teacher][i]), i) for i in candidates if i not in labels
            )
            examples |= {i: label for _, i in ranked[:10]}
        assert len(examples) == len(train_labels) + 20
        expected = pytest.approx(
            fit_classifier(student, examples).log_odds(features[student]), abs=0.01
        )
        assert model.classifiers[student].log_odds(features[student]) == expected


def score_unseen_junk(spark, syllables: list[str], rounds: int) -> np.ndarray:
    """Return the mean content and metadata scores of unlabelled low-quality documents.

    The synthetic low-quality documents share one source and use two vocabularies. Those built
    from `syllables` are never labelled.
    """
    source_vocabularies = [
        ("good", ["ka", "lo", "mi"]),
        ("farm", ["xx", "$$"]),
        ("farm", syllables),
    ]
    records = []
    for i in range(300):
        source, vocabulary = source_vocabularies[i % 3]
        records.append(
            (i, random_text(i, 60 if i % 3 else 200, vocabulary), "en", source)
        )
    features_df = extract_document_features(make_documents_df(spark, records))
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(i, 1 - i % 3) for i in range(90) if i % 3 < 2]
    )
    model = co_train(features_df, labels_df, CoTrainingConfig(rounds=rounds))
    assert len(model.exchanged) == rounds and all(model.exchanged)
    scores_df = score_documents(features_df, model).filter("doc_id % 3 = 2")
    return np.mean(rows(scores_df, "content_score", "metadata_score"), axis=0)


def test_content_view_learns_low_quality_vocabulary_from_metadata_pseudo_labels(spark):
    baseline_score, co_trained_score = (
        score_unseen_junk(spark, ["qq", "zw"], rounds)[0] for rounds in (0, 2)
    )
    assert co_trained_score < 0.05 and baseline_score > 0.3


def test_views_keep_their_predictions_when_they_confidently_disagree(spark):
    content_score, metadata_score = score_unseen_junk(
        spark, ["ka", "lo", "qq"], rounds=1
    )
    assert content_score > 0.5 > metadata_score


def test_edge_case_rows_and_labels_score_the_same_in_any_order(spark, odd):
    label_records = [(1, 1), (1, 1), (2, 0), (2, 1), (3, 0), (4, None), (None, 1)]
    label_records += [(6, 0), (7, 5), (99, 1)]
    labels_df = with_conflicting_columns(make_df(spark, LABELS_SCHEMA, label_records))

    def train_and_score(docs_df):
        features_df = extract_document_features(docs_df)
        model = co_train(features_df, labels_df, CoTrainingConfig(rounds=1))
        return [
            score
            for _, score in rows(score_documents(features_df, model), "doc_id", "score")
        ]

    scores = train_and_score(odd)
    assert len(scores) == len(edge_case_records()) and all(
        0 <= score <= 1 for score in scores
    )
    assert scores == pytest.approx(train_and_score(odd.repartition(2)))


def test_without_labels_every_score_is_one_half(spark, odd, empty):
    model = co_train(
        extract_document_features(empty),
        make_df(spark, LABELS_SCHEMA, []),
        CoTrainingConfig(rounds=1),
    )
    assert rows(score_documents(extract_document_features(empty), model)) == []
    assert set(
        rows(score_documents(extract_document_features(odd), model), "score")
    ) == {(0.5,)}
