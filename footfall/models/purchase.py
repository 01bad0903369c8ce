"""Predict at a session's first hit whether the session will end in a purchase."""

import datetime as dt
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.dates import DateRange
from footfall.functions.text import strip
from footfall.operators.hits import VISITOR_KEY
from footfall.operators.sessions import FirstHit, summarize_sessions
from footfall.operators.shaping import union_by_name
from footfall.plans.run import AD_HOC_RUN, Run
from footfall.session import cached, create_small_df, staged
from footfall.settings import HELD_OUT_DAYS
from footfall.sinks import files
from footfall.sources.hits import read_hits
from footfall.sources.tables import DataDir

_FEATURES = ("view_name", "medium", "device", "familiarity", "buying_habit")
_SESSION_FIRST_HIT = FirstHit(
    "opening", "true", {"session_id": "hit_id", "medium": "medium", "device": "device"}
)
_NUM_HASHED_FEATURES = 1 << 12
# Precision of the Gaussian (L2) prior on each weight; shrinks rare values towards the average.
_PRIOR_PRECISION = 4.0
_MODEL_NAME = "session_purchase_model"


def build_session_features(hits: DataFrame) -> DataFrame:
    """Return one row per session with the `purchased` label and features known at its first hit.

    Features are the hit's own attributes, the visitor's prior session count (`familiarity`, in
    log2 buckets) and the smoothed log odds of a purchase in those sessions (`buying_habit`).
    """
    history_window = (
        Window.partitionBy(*VISITOR_KEY)
        .orderBy("start_ts")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sessions = summarize_sessions(
        hits, [_SESSION_FIRST_HIT], ["purchase_hits"]
    ).withColumn("purchased", F.col("purchase_hits") > 0)
    visits = F.count("*").over(history_window)
    purchases = F.count_if("purchased").over(history_window)
    return sessions.select(
        "session_id",
        "view_name",
        "user_id",
        "date",
        "purchased",
        *(F.lower(strip(name)).alias(name) for name in ("medium", "device")),
        F.ceil(F.log2(visits + 1)).cast("string").alias("familiarity"),
        F.round(F.log((purchases + 1) / (visits - purchases + 8) * 8), 1).alias(
            "buying_habit"
        ),
    )


def train(sessions: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the output of `build_session_features`.

    Sessions with identical features and label are first aggregated into one weighted row, so the
    cost per optimizer iteration does not grow with traffic. Feature hashing avoids collecting the
    distinct feature values.
    """
    counts = sessions.groupBy(
        *_FEATURES, F.col("purchased").cast("double").alias("label")
    ).count()
    # One pseudo-observation per class keeps the fit finite when a class is missing from the data.
    prior_rows = [{"label": 0, "count": 1}, {"label": 1, "count": 1}]
    prior = create_small_df(
        sessions.sparkSession, prior_rows, "label double, count bigint"
    )
    with cached(union_by_name([counts, prior])) as examples:
        (total_weight,) = examples.agg(F.sum("count")).first()
        stages = [
            FeatureHasher(
                inputCols=_FEATURES,
                outputCol="features",
                numFeatures=_NUM_HASHED_FEATURES,
            ),
            LogisticRegression(
                weightCol="count",
                regParam=_PRIOR_PRECISION / total_weight,
                standardization=False,
            ),
        ]
        return Pipeline(stages=stages).fit(examples)


def score(model: PipelineModel, sessions: DataFrame) -> DataFrame:
    """Return the label and predicted purchase `probability` for `build_session_features` rows."""
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return model.transform(sessions).select(
        "session_id", "view_name", "user_id", "date", "purchased", probability
    )


def save_model(spark: SparkSession, model: PipelineModel, run: Run) -> None:
    """Save the model as a new version, and mark it as current only after the write completes."""
    model_dir = run.path(spark, _MODEL_NAME)
    version = f"{run.date}-{uuid.uuid4().hex}"
    model.save(f"{model_dir}/{version}")
    files.write_text(spark, f"{model_dir}/current", version)


def load_model(spark: SparkSession, run: Run) -> PipelineModel:
    """Load the current model version from the warehouse."""
    model_dir = run.path(spark, _MODEL_NAME)
    version = files.read_text(spark, f"{model_dir}/current")
    if not version:
        raise FileNotFoundError(f"no model has been stored in {model_dir}")
    return PipelineModel.load(f"{model_dir}/{version}")


def session_purchase_model(
    spark: SparkSession,
    data_dir: DataDir,
    run: Run = AD_HOC_RUN,
    cutoff: dt.date | None = None,
) -> DataFrame:
    """Train on sessions before `cutoff`, save the model and score the held-out sessions."""
    cutoff = cutoff or run.days_ago(HELD_OUT_DAYS)
    sessions = staged(
        build_session_features(read_hits(spark, data_dir)), "session-features"
    )
    model = train(sessions.filter(F.col("date") < cutoff))
    save_model(spark, model, run)
    return score(model, sessions.filter(F.col("date") >= cutoff))


def score_sessions(
    spark: SparkSession, data_dir: DataDir, run: Run, days: DateRange | None = None
) -> DataFrame:
    """Score the sessions in `days` (default: since yesterday) with the saved purchase model."""
    days = days or run.recent(1)
    sessions = build_session_features(read_hits(spark, data_dir, days.with_history()))
    return score(load_model(spark, run), sessions.filter(days.holds()))
