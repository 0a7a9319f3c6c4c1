"""Daily fleet-wide traffic index that is robust to cameras being added, removed or missing days.

Visitors per camera-day are modelled as a camera level times a date factor. The two are fitted
alternately (iterative proportional fitting) on the observed camera-days.
"""

from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    collect_list,
    count,
    explode,
    lit,
    sort_array,
    unix_date,
)

from doortally.functions.clock import DEFAULT_TZ
from doortally.functions.numbers import array_literal
from doortally.reports.traffic import camera_day_visitors
from doortally.schemas import CAMERA_KEYS
from doortally.workspace import checkpoint


def like_for_like_index(
    line_counts: DataFrame, tz: str = DEFAULT_TZ, iterations: int = 20
) -> DataFrame:
    """Return ``cameras``, ``visitors`` and ``traffic_index`` per date, with the index scaled to a mean of 100.

    Only per-date values are held on the driver. Camera levels are never materialised: cameras that
    reported on the same dates are grouped into one row, and each iteration is a single aggregation.
    """
    camera_days = checkpoint(
        camera_day_visitors(line_counts, tz, at_least=1).withColumn(
            "day", unix_date("date")
        )
    )
    daily_totals = camera_days.groupBy("date", "day").agg(
        count("*").alias("cameras"), F.sum("visitors").alias("visitors")
    )
    daily_rows = sorted(daily_totals.select("day", "visitors").collect())
    visitors = [row.visitors for row in daily_rows]
    date_idx = (
        array_position(
            array_literal([row.day for row in daily_rows], "int"), col("day")
        )
        - 1
    ).cast("int")
    reporting_patterns = checkpoint(
        camera_days.groupBy(CAMERA_KEYS)
        .agg(
            sort_array(collect_list(date_idx)).alias("slots"),
            F.sum("visitors").alias("visitors"),
        )
        .groupBy("slots")
        .agg(F.sum("visitors").alias("visitors"))
    )

    factors = [1.0] * len(daily_rows)
    for _ in range(iterations if daily_rows else 0):
        factors = [
            total / level
            for total, level in zip(
                visitors, _sum_levels_by_date(reporting_patterns, factors), strict=True
            )
        ]

    mean_factor = fmean(factors or [1.0])
    index_values = array_literal(
        [100 * factor / mean_factor for factor in factors], "double"
    )
    return daily_totals.select(
        "date", "cameras", "visitors", index_values[date_idx].alias("traffic_index")
    )


def _sum_levels_by_date(
    reporting_patterns: DataFrame, factors: list[float]
) -> list[float]:
    """Sum the levels of the cameras that reported on each date, returning the totals in date order."""
    factor_array = array_literal(factors, "double")
    level = col("visitors") / aggregate(
        "slots", lit(0.0), lambda acc, date_idx: acc + factor_array[date_idx]
    )
    levels_df = reporting_patterns.withColumn("level", level).select(
        explode("slots").alias("slot"), "level"
    )
    return [
        total for _, total in sorted(levels_df.groupBy("slot").sum("level").collect())
    ]
