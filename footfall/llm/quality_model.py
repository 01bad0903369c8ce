"""A quality classifier that learns from few labels by co-training (Blum and Mitchell, 1998).

One logistic classifier uses only a document's text content, the other only its page metadata. In
each round both score all unlabelled documents, and each passes its most confident predictions to
the other as pseudo-labels. Finally, each is calibrated on held-out labels, and the two calibrated
views are blended into one probability.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.corpus import staged_bulk, utf8
from footfall.llm.quality_views import (
    FEATURE_VIEWS,
    extract_content_features,
    build_feature_matrix,
    extract_metadata_features,
)
from footfall.llm.tasks import batch_udf, row_udf
from footfall.operators.shaping import union_by_name
from footfall.session import staged

VIEW_PENALTIES = {"content": 0.02, "metadata": 1.0}

_NEWTON_STEPS = 25
_CALIBRATION_PENALTY = 0.5
_CALIBRATION_STRIDE = 4


@dataclass(frozen=True)
class CoTrainingConfig:
    """Limits on the classifiers' training data.

    At most `max_labels` labelled documents are used, sampled by hash. In each of the `rounds`, a
    view may pseudo-label `nominations` more documents per class than in the previous round, provided
    that their predicted class probability is at least `confidence`. Pseudo-labels are reselected
    every round, so earlier errors can be corrected.
    """

    max_labels: int = 10_000
    rounds: int = 3
    nominations: int = 300
    confidence: float = 0.8


@dataclass(frozen=True)
class Logistic:
    """A logistic regression model."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        penalty: float,
        prior: float = 0.0,
    ) -> "Logistic":
        """Fit by damped Newton steps. The L2 `penalty` shrinks weights to `prior` and bias to 0."""
        design = np.column_stack([features, np.ones(len(features), features.dtype)])
        prior_mean = np.append(np.full(features.shape[1], prior), 0.0)

        def log_odds(coefs: np.ndarray) -> np.ndarray:
            return design @ coefs.astype(design.dtype)

        def loss(coefs: np.ndarray) -> float:
            log_loss = np.logaddexp(0, (1.0 - 2 * labels) * log_odds(coefs)).sum()
            return log_loss + penalty / 2 * np.square(coefs - prior_mean).sum()

        coefs = prior_mean
        for _ in range(_NEWTON_STEPS):
            probs = _sigmoid(log_odds(coefs))
            gradient = (probs - labels).astype(design.dtype) @ design + penalty * (
                coefs - prior_mean
            )
            weighted_design = design * np.sqrt(probs * (1 - probs))[:, None]
            step = np.linalg.solve(
                weighted_design.T @ weighted_design + penalty * np.eye(len(coefs)),
                gradient,
            )
            coefs = min(
                (coefs - step / 2**n_halvings for n_halvings in range(6)), key=loss
            )
            if step @ gradient < 1e-2:
                break
        return cls(coefs[:-1], float(coefs[-1]))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for each row."""
        return features @ self.weights + self.bias


@dataclass(frozen=True)
class QualityModel:
    """Per-view classifiers and calibrations, their blend, and the pseudo-label count per round."""

    classifiers: dict[str, Logistic]
    calibrations: dict[str, Logistic]
    blend: Logistic
    exchanged: tuple[int, ...]


def extract_document_features(
    docs: DataFrame, metadata_cols: Sequence[str] = ("source", "lang")
) -> DataFrame:
    """Stage two feature views per `doc_id`: one from `text`, one from `n_chars` and `metadata_cols`.

    Null text and metadata are treated as empty, and a null size as 0. Null ids and duplicate rows
    are preserved, and other columns are dropped.
    """

    def extract_views(text: bytes, *metadata) -> tuple[bytes, bytes]:
        return extract_content_features(text), extract_metadata_features(*metadata)

    input_cols = utf8(), F.col("n_chars").cast("bigint"), *map(utf8, metadata_cols)
    views = row_udf(extract_views, "content binary, metadata binary")(
        *input_cols
    ).alias("views")
    return staged_bulk(
        docs.select("doc_id", views).select("doc_id", "views.*"), "views"
    )


def co_train(
    features_df: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> QualityModel:
    """Train on `labels` (`doc_id`, `quality` of 0 or 1) and on all unlabelled documents.

    A document whose labels are null, invalid or conflicting is treated as unlabelled. With no
    labels, the model scores every document 0.5.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.min("quality").cast("int").alias("label"),
            F.max("quality").alias("highest"),
        )
        .filter("label = highest")
        .drop("highest")
    )
    sample_order = F.xxhash64("doc_id"), *FEATURE_VIEWS
    labelled_df = features_df.select("doc_id").distinct().join(valid_labels, "doc_id")
    selected_df = labelled_df.orderBy(sample_order[0]).limit(config.max_labels)
    sample = (
        _join_feature_views(features_df, selected_df).orderBy(*sample_order).toArrow()
    )
    is_holdout = np.arange(len(sample)) % _CALIBRATION_STRIDE == _CALIBRATION_STRIDE - 1
    train_set = sample.filter(~is_holdout)
    holdout_set = sample.filter(is_holdout)

    classifiers = {view: _fit_view(view, train_set) for view in FEATURE_VIEWS}
    pseudo_label_counts = []
    for round_idx in range(config.rounds):
        top_k = (round_idx + 1) * config.nominations
        pseudo_labels = _select_pseudo_labels(
            features_df, valid_labels, classifiers, top_k, config.confidence
        )
        pseudo_examples = (
            _join_feature_views(features_df, pseudo_labels)
            .orderBy("teacher", *sample_order)
            .toArrow()
        )
        pseudo_label_counts.append(len(pseudo_examples))
        for view in FEATURE_VIEWS:
            other_view_examples = pseudo_examples.filter(pc.field("teacher") != view)
            classifiers[view] = _fit_view(view, train_set, other_view_examples)
    return QualityModel(
        classifiers, *_calibrate(classifiers, holdout_set), tuple(pseudo_label_counts)
    )


def score_documents(features_df: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's `doc_id`, probability of good quality (`score`) and per-view scores."""

    def score_views(*packed_views: pa.Array) -> pa.Array:
        logits = _calibrated_log_odds(
            model.classifiers, model.calibrations, packed_views
        )
        scores = _sigmoid(np.column_stack([model.blend.log_odds(logits), logits]))
        return pa.StructArray.from_arrays(list(scores.T.copy()), score_names)

    score_names = ["score", *(f"{view}_score" for view in FEATURE_VIEWS)]
    scores = batch_udf(
        score_views, ", ".join(f"{name} double" for name in score_names)
    )(*FEATURE_VIEWS)
    return features_df.select("doc_id", scores.alias("scores")).select(
        "doc_id", "scores.*"
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _join_feature_views(features_df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Join one pair of feature views to each row of `selected_df`, which must be broadcastable."""
    grouped = features_df.join(F.broadcast(selected_df), "doc_id").groupBy(
        *selected_df.columns
    )
    return grouped.agg(F.min(F.struct(*FEATURE_VIEWS)).alias("views")).select(
        *selected_df.columns, "views.*"
    )


def _fit_view(view: str, *tables: pa.Table) -> Logistic:
    features = np.concatenate(
        [build_feature_matrix(view, table[view]) for table in tables]
    )
    labels = np.concatenate([table["label"].to_numpy() for table in tables])
    return Logistic.fit(features, labels, VIEW_PENALTIES[view])


def _select_pseudo_labels(
    features_df: DataFrame,
    valid_labels: DataFrame,
    classifiers: dict[str, Logistic],
    top_k: int,
    min_confidence: float,
) -> DataFrame:
    """Select the `top_k` most confident unlabelled documents per `teacher` view and `label`.

    Documents on which the views confidently disagree are excluded, since the views would only swap
    their predictions.
    """

    def predict_views(*packed_views: pa.Array) -> pa.Array:
        logits = [
            classifiers[v].log_odds(build_feature_matrix(v, rows))
            for v, rows in zip(FEATURE_VIEWS, packed_views)
        ]
        return pa.StructArray.from_arrays(logits, FEATURE_VIEWS)

    def is_confident(log_odds: Column) -> Column:
        return 1 / (1 + F.exp(-log_odds)) >= min_confidence

    logits = batch_udf(
        predict_views, ", ".join(f"{view} double" for view in FEATURE_VIEWS)
    )(*FEATURE_VIEWS)
    predictions = (
        features_df.dropna(subset="doc_id")
        .select("doc_id", logits.alias("odds"))
        .groupBy("doc_id")
        .agg(*(F.min(f"odds.{view}").alias(view) for view in FEATURE_VIEWS))
        .join(valid_labels, "doc_id", "left")
        .filter("label IS NULL")
        .filter(
            ~(
                is_confident(F.greatest(*FEATURE_VIEWS))
                & is_confident(-F.least(*FEATURE_VIEWS))
            )
        )
        .unpivot("doc_id", list(FEATURE_VIEWS), "teacher", "odds")
        .filter(is_confident(F.abs("odds")))
        .withColumn("label", (F.col("odds") > 0).cast("int"))
    )
    predictions = staged(predictions, "opinions")
    rankings = (
        predictions.filter(f"teacher = '{view}' AND label = {label}").orderBy(
            -F.abs("odds"), "doc_id"
        )
        for view, label in product(FEATURE_VIEWS, (0, 1))
    )
    return union_by_name(ranking.limit(top_k) for ranking in rankings).select(
        "doc_id", "teacher", "label"
    )


def _calibrated_log_odds(
    classifiers: dict[str, Logistic],
    calibrations: dict[str, Logistic],
    packed_views: tuple,
) -> np.ndarray:
    """Return a matrix of calibrated log odds with one column per view."""
    raw_logits = (
        classifiers[view].log_odds(build_feature_matrix(view, v))
        for view, v in zip(FEATURE_VIEWS, packed_views)
    )
    return np.column_stack(
        [
            calibrations[v].log_odds(logits[:, None])
            for v, logits in zip(FEATURE_VIEWS, raw_logits)
        ]
    )


def _calibrate(
    classifiers: dict[str, Logistic], holdout_set: pa.Table
) -> tuple[dict[str, Logistic], Logistic]:
    """Fit Platt scaling per view, then the blend. With few labels, views are weighted equally."""
    labels = holdout_set["label"].to_numpy()
    calibrations = {}
    for view in FEATURE_VIEWS:
        raw_logits = classifiers[view].log_odds(
            build_feature_matrix(view, holdout_set[view])
        )
        calibrations[view] = Logistic.fit(
            raw_logits[:, None], labels, _CALIBRATION_PENALTY, prior=1.0
        )
    logits = _calibrated_log_odds(
        classifiers, calibrations, tuple(holdout_set[view] for view in FEATURE_VIEWS)
    )
    return calibrations, Logistic.fit(
        logits, labels, _CALIBRATION_PENALTY, prior=1 / len(FEATURE_VIEWS)
    )
