"""Validation and type casting of raw detections, shared by all track computations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lower, when

from doortally.functions.nulls import all_not_null
from doortally.functions.numbers import finite_or_null
from doortally.functions.timetext import parse_wall_time
from doortally.schemas import CAMERA_KEYS

CAMERA_TYPES = ["near", "far"]

# Per-frame labels produced by the gender model.
MAN, WOMAN = "Man", "Woman"

_UUID_PATTERN = (
    r"\A\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}\z"
)
_DIGITS_PATTERN = r"\A[0-9]+\z"


def _validation_rules() -> dict[str, Column]:
    """Return the conditions a valid detection must satisfy, keyed by rejection reason."""
    object_id = col("object_id")
    return {
        "bad_camera_type": col("camera_type").isin(CAMERA_TYPES),
        "no_camera": all_not_null(*CAMERA_KEYS),
        "bad_session_id": col("session_id").rlike(_UUID_PATTERN),
        "bad_object_id": object_id.rlike(_DIGITS_PATTERN)
        & object_id.try_cast("int").isNotNull(),
    }


def get_valid_detections(
    detections: DataFrame, seen_at: Column | None = None
) -> DataFrame:
    """Return the detections that pass validation, with typed columns and raw gender labels.

    ``seen_at`` defaults to the camera's wall-clock time, or null if it can't be parsed. Duplicate
    rows are kept, since every frame counts as a vote.
    """
    for rule in _validation_rules().values():
        detections = detections.filter(rule)
    return detections.select(
        "id",
        "created_at",
        "camera_type",
        *CAMERA_KEYS,
        lower("session_id").alias("session_id"),
        col("object_id").try_cast("int").alias("object_id"),
        (parse_wall_time("recording_time") if seen_at is None else seen_at).alias(
            "seen_at"
        ),
        "gender",
        "age",
        "emotion",
        finite_or_null(col("confidence")).alias("confidence"),
    )


def rejected_detections(detections: DataFrame) -> DataFrame:
    """Return the raw rows that :func:`get_valid_detections` drops, with the first failed rule as ``reason``."""
    reasons = [
        when(rule, None).otherwise(reason)
        for reason, rule in _validation_rules().items()
    ]
    return detections.withColumn("reason", coalesce(*reasons)).filter(
        all_not_null("reason")
    )


def recode_gender(detections: DataFrame) -> DataFrame:
    """Recode near-camera genders: exactly ``Man`` becomes male, and anything else, including null, female."""
    recoded = when(col("gender") == MAN, "male").otherwise("female")
    return detections.withColumn(
        "gender", when(col("camera_type") == "near", recoded).otherwise(col("gender"))
    )


def clean_detections(
    detections: DataFrame, camera_type: str | None = None
) -> DataFrame:
    """Return valid detections with recoded genders, optionally filtered by camera type."""
    if camera_type is not None:
        detections = detections.filter(col("camera_type") == camera_type)
    return recode_gender(get_valid_detections(detections))


def get_timestamped_detections(
    detections: DataFrame, camera_type: str | None = None
) -> DataFrame:
    """Return cleaned detections with a non-null ``seen_at``."""
    frames = clean_detections(detections, camera_type)
    # The explode blocks predicate pushdown, so the timestamp string is parsed once instead of twice.
    return frames.withColumn("seen_at", explode(array("seen_at"))).filter(
        all_not_null("seen_at")
    )
