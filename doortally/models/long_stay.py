"""Predict from a person's first detection whether they will have a long stay at a near camera.

The model is a logistic regression on the time of day and week, the first frame's predicted attributes,
and the camera's historical long-stay rate. Per-camera rates are joined from a lookup table, so the
model's size doesn't grow with the number of cameras.
"""

from math import tau

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    count_if,
    exp,
    lit,
    log,
    pmod,
    sin,
    struct,
    weekday,
    when,
    zeroifnull,
)

from doortally.functions.clock import DAY, SECOND, wall_micros
from doortally.functions.numbers import array_literal
from doortally.operators.detections import get_timestamped_detections
from doortally.operators.joins import salted_join
from doortally.operators.ordered import detect_hot_groups
from doortally.periods import start_of_last_week
from doortally.schemas import CAMERA_KEYS, CAMERA_DAY_KEYS, CAMERA_DDL, TRACK_KEYS
from doortally.sources.store import Table
from doortally.workspace import checkpoint

LONG_STAY_THRESHOLD = 30 * SECOND

# The face model's emotions other than "neutral", which is the baseline.
EMOTIONS = ["angry", "disgust", "fear", "happy", "sad", "surprise"]

# Pseudocount added to each camera's long and short stays, so that a new camera starts at even odds.
PRIOR_STAYS = 2


def first_sightings(detections: DataFrame) -> DataFrame:
    """Return each near-camera track's earliest frame, with its ``date`` and the ``long_stay`` label."""
    first_frame = F.min(struct("seen_at", "gender", "age", "emotion", "confidence"))
    duration = wall_micros(F.max("seen_at")) - wall_micros(F.min("seen_at"))
    return (
        get_timestamped_detections(detections, "near")
        .groupBy(TRACK_KEYS)
        .agg(
            first_frame.alias("first"),
            (duration >= LONG_STAY_THRESHOLD).alias("long_stay"),
        )
        .select(
            *TRACK_KEYS,
            col("first.seen_at").cast("date").alias("date"),
            "long_stay",
            "first.*",
        )
    )


class LongStayModel:
    """Long-stay classifier persisted as two tables: the regression weights and per-camera stay counts."""

    def __init__(self, spark: SparkSession, model_dir: str):
        self.weights = Table(
            spark,
            f"{model_dir}/long_stay_weights",
            "intercept double, weights array<double>",
        )
        self.cameras = Table(
            spark,
            f"{model_dir}/long_stay_cameras",
            f"{CAMERA_DDL}, long bigint, short bigint",
        )

    def fit(self, sightings: DataFrame) -> None:
        """Train on :func:`first_sightings` output and save the model. With empty input, it always predicts 0.5."""
        stay_counts = {
            "long": count_if("long_stay"),
            "short": count_if(~col("long_stay")),
        }
        daily_counts = sightings.groupBy(CAMERA_DAY_KEYS).agg(
            *(count.alias(name) for name, count in stay_counts.items())
        )
        self.cameras.replace(
            daily_counts.groupBy(CAMERA_KEYS).agg(
                *(F.sum(name).alias(name) for name in stay_counts)
            )
        )

        # Exclude each training track's own date from its camera's counts to avoid target leakage.
        camera_window = Window.partitionBy(CAMERA_KEYS)
        other_day_counts = daily_counts.withColumns(
            {name: F.sum(name).over(camera_window) - col(name) for name in stay_counts}
        )
        features = array_to_vector(array(_feature_columns()))
        label = col("long_stay").cast("double")
        training_df = salted_join(
            sightings,
            other_day_counts,
            CAMERA_DAY_KEYS,
            detect_hot_groups(sightings, CAMERA_DAY_KEYS),
            TRACK_KEYS,
        )
        training_df = training_df.select(
            features.alias("features"), label.alias("label")
        )

        intercept, weights = 0.0, []
        if not sightings.isEmpty():
            regression = LogisticRegression(regParam=0.001, tol=1e-5).fit(
                checkpoint(training_df)
            )
            intercept = regression.intercept
            weights = regression.coefficients.toArray()
        model_params = {
            "intercept": lit(intercept),
            "weights": array_literal(weights, "double"),
        }
        self.weights.replace(
            sightings.sparkSession.range(1, numPartitions=1).withColumns(model_params)
        )

    def score(self, sightings: DataFrame) -> DataFrame:
        """Add the long-stay ``probability`` predicted by the saved model."""
        intercept, weights = self.weights.read().first()
        log_odds = sum(
            (weight * feature for weight, feature in zip(weights, _feature_columns())),
            lit(intercept),
        )
        # Round because the last digits depend on the order in which the gradients were summed.
        probability = F.round(1 / (1 + exp(-log_odds)), 6).alias("probability")
        enriched_df = salted_join(
            sightings,
            self.cameras.read(),
            CAMERA_KEYS,
            detect_hot_groups(sightings, CAMERA_KEYS),
            TRACK_KEYS,
            "left",
        )
        return enriched_df.select(*sightings.columns, probability)


def backtest_last_week(detections: DataFrame, model_dir: str) -> DataFrame:
    """Hold out the last seven dates, train on the earlier tracks, and score the holdout with the saved model."""
    sightings = checkpoint(first_sightings(detections))
    is_holdout = col("date") >= start_of_last_week(sightings)
    model = LongStayModel(detections.sparkSession, model_dir)
    model.fit(sightings.filter(~is_holdout))
    return model.score(sightings.filter(is_holdout)).select(
        *TRACK_KEYS, "date", "long_stay", "probability"
    )


def _feature_columns() -> list[Column]:
    long_count, short_count = (
        coalesce(name, lit(0)) + PRIOR_STAYS for name in ("long", "short")
    )
    age = when(col("age").between(1, 99), col("age"))
    confidence = when(col("confidence").between(0, 1), col("confidence"))
    day_angle = pmod(wall_micros("seen_at"), lit(DAY)) * (tau / DAY)
    features = [
        log(long_count / short_count),
        *(
            trig_fn(harmonic * day_angle)
            for harmonic in (1, 2)
            for trig_fn in (sin, cos)
        ),
        weekday(col("seen_at").cast("date")) >= 5,
        *(age, age.isNull(), confidence, confidence.isNull()),
        col("gender") == "male",
        *(col("emotion") == emotion for emotion in EMOTIONS),
    ]
    return [zeroifnull(feature.cast("double")) for feature in features]
