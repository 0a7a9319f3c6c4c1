"""Parse the item store's export: one JSON line per item, with each attribute wrapped in a type descriptor.

    {"Item": {"id": {"S": "ab12"}, "zone_id": {"N": "7"}, "gender": {"NULL": true}}}

An export is a DataFrame of ``line_no``, ``feed`` and ``payload``. Decoding assigns every line exactly
one *outcome* (loaded, filtered out or quarantined), so no line is silently dropped.

Files may be stored directly in the export directory. Imported files are partitioned as
``of_feed=<feed>/arrival_hour=<hours since epoch>``, so a job reads only its own feed and dates in any time zone.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    inline,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DoubleType,
    IntegralType,
    StructField,
    StructType,
    TimestampType,
)

from doortally.functions.clock import DEFAULT_TZ, HOUR
from doortally.functions.nulls import all_not_null
from doortally.functions.numbers import (
    floor_to_multiple,
    parse_double,
    parse_integer,
    integer_divide,
)
from doortally.functions.timetext import parse_instant
from doortally.operators.numbering import number_lines
from doortally.periods import ALL_ARRIVALS, Arrivals, in_business_hours, instant_literal
from doortally.schemas import CAMERA_KEYS, COUNTER_COLUMNS, FEED_SCHEMAS

LOADED = "loaded"
QUARANTINE_OUTCOMES = ["unknown_feed", "malformed", "bad_created_at", "bad_number"]

# Far cameras count people and near cameras detect faces. Crossings have no camera type.
CAMERA_TYPE_BY_FEED = {"line_counts": "far", "detections": "near"}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches an S or N key, literal or Unicode-escaped, followed by a non-string value.
_NON_STRING_VALUE_PATTERN = r'"(?:[SN]|\\u0053|\\u004[eE])"(?=\s*+:\s*+[^"])'


def read_export_files(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read one feed's plain or compressed JSON Lines files as an export, numbering lines in file-name order."""
    lines = number_lines(spark.read.text(path), "line_no")
    return lines.select(
        "line_no", lit(feed).alias("feed"), col("value").alias("payload")
    )


def export_partition_columns(feed: str) -> dict[str, Column]:
    """Return the partition column expressions used when importing lines of ``feed``."""
    item = _parse_payload(StructType([FEED_SCHEMAS[feed]["created_at"]]))
    hour = integer_divide(
        floor_to_multiple(unix_micros(item[0]["created_at"]), HOUR), HOUR
    )
    return {"of_feed": lit(feed), "arrival_hour": hour}


def file_pruning_filter(path: Column, feed: str | None, arrivals: Arrivals) -> Column:
    """Build a predicate that prunes files whose partition values fall outside the feed or arrival window.

    Lines without an arrival time match every window.
    """

    def extract_partition_value(pattern: str) -> Column:
        return regexp_extract(path, pattern + r"/[^/]+$", 1)

    predicate = (
        extract_partition_value(r"/of_feed=(\w+)/arrival_hour=[^/]+").isin(feed, "")
        if feed
        else lit(True)
    )
    hour = extract_partition_value(r"/arrival_hour=(-?\d+)").try_cast("long")
    if arrivals.after:
        predicate &= hour.isNull() | (
            (hour + 1) * HOUR - 1 > unix_micros(instant_literal(arrivals.after))
        )
    if arrivals.through:
        predicate &= hour.isNull() | (
            hour * HOUR <= unix_micros(instant_literal(arrivals.through))
        )
    return predicate


def decode(export: DataFrame, feed: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Parse one feed's lines into the feed's typed columns and assign each line an ``outcome``.

    The raw ``payload`` is large, so it is kept only for quarantined lines.
    """
    items = (
        _parse_items(export, feed)
        .withColumn("outcome", _line_outcome(feed, tz))
        .drop("well_formed")
    )
    return items.withColumn(
        "payload", when(col("outcome").isin(QUARANTINE_OUTCOMES), col("payload"))
    )


def classify_lines(export: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Return ``line_no``, ``feed``, ``outcome`` and, if quarantined, ``payload`` for every line of every feed."""
    lines = export.filter(~col("feed").isin(*FEED_SCHEMAS)).withColumn(
        "outcome", lit("unknown_feed")
    )
    for feed in FEED_SCHEMAS:
        lines = lines.unionByName(decode(export, feed, tz).select(lines.columns))
    return lines


def loaded(lines: DataFrame) -> DataFrame:
    return lines.filter(col("outcome") == LOADED).drop("feed", "payload", "outcome")


def filter_quarantined(lines: DataFrame) -> DataFrame:
    return lines.filter(col("outcome").isin(QUARANTINE_OUTCOMES)).select(
        "line_no", "feed", "payload", "outcome"
    )


def scan_feed(
    export: DataFrame,
    feed: str,
    arrivals: Arrivals = ALL_ARRIVALS,
    camera_type: str | None = None,
) -> DataFrame:
    """Return the well-formed items in the arrival window, using the schema of the feed's table."""
    items = _parse_items(export, feed).filter(col("well_formed") & arrivals.cover())
    if camera_type is not None:
        items = items.filter(col("camera_type") == camera_type)
    return items.select(FEED_SCHEMAS[feed].names)


def _parse_items(export: DataFrame, feed: str) -> DataFrame:
    # The generator blocks predicate pushdown, so each line is parsed and cast once regardless of later filters.
    return export.filter(col("feed") == feed).select(
        "*", inline(_parse_payload(FEED_SCHEMAS[feed]))
    )


def _parse_payload(schema: StructType) -> Column:
    """Parse the payload into a single-element array whose struct holds ``well_formed`` and the typed attributes."""
    # from_json would return non-string values as raw JSON text, so rename their keys to one that is not read.
    payload = regexp_replace("payload", _NON_STRING_VALUE_PATTERN, '"_"')
    # from_json ignores trailing content, so wrap the payload in an array with a sentinel as the second element.
    # An intact sentinel means the payload is exactly one value. It holds the payload's hash, so it can't be forged.
    checksum = xxhash64("payload")
    wrapped_json = concat(
        lit("["), payload, lit(',{"seal":'), checksum.cast("string"), lit("}]")
    )
    item_ddl = ", ".join(
        f"{name}: struct<S: string, N: string>" for name in schema.names
    )
    parsed = from_json(
        wrapped_json,
        f"array<struct<Item: struct<{item_ddl}>, seal: bigint>>",
        _STRICT_JSON_OPTIONS,
    )

    def extract_item(pair: Column) -> Column:
        return when(get(pair, 1)["seal"] == checksum, get(pair, 0)["Item"])

    def to_typed_struct(item: Column) -> Column:
        return struct(
            item.isNotNull().alias("well_formed"),
            *(_extract_attribute(item, field) for field in schema),
        )

    return transform(transform(array(parsed), extract_item), to_typed_struct)


def _extract_attribute(item: Column, field: StructField) -> Column:
    value = coalesce(item[field.name]["S"], item[field.name]["N"])
    if isinstance(field.dataType, TimestampType):
        value = parse_instant(value)
    elif isinstance(field.dataType, IntegralType):
        value = parse_integer(value, field.dataType)
    elif isinstance(field.dataType, DoubleType):
        value = parse_double(value)
    return value.alias(field.name)


def _line_outcome(feed: str, tz: str) -> Column:
    outcome = when(~col("well_formed"), "malformed")
    if feed in CAMERA_TYPE_BY_FEED:
        outcome = outcome.when(
            ~col("camera_type").eqNullSafe(CAMERA_TYPE_BY_FEED[feed]), "other_camera"
        )
    outcome = outcome.when(col("created_at").isNull(), "bad_created_at")
    if feed == "line_counts":
        return outcome.when(
            ~all_not_null(*CAMERA_KEYS, *COUNTER_COLUMNS), "bad_number"
        ).otherwise(LOADED)
    return outcome.when(
        ~in_business_hours("created_at", tz), "outside_hours"
    ).otherwise(LOADED)
