"""Maximum-likelihood pairing: fit each zone's dwell time distribution, then use it to pair entries with exits.

The queue policies assume that every crossing is detected and every gender is correct, so one missed exit
shifts all later pairs of the day. This model leaves an entry or exit unmatched when that is more likely.

Fitting does not need pairs. A zone's exits per second are its entries per second convolved with the dwell
time distribution. A grid search scores log-normal candidates by how well they predict each day's exits, and
selects the one with the highest total log-likelihood.

Pairing works on aggregated counts. Crossings of the same gender in the same *cell*, a time bucket spanning a
fraction of the median stay, are treated as interchangeable and placed at their mean time. The most likely
pairing is then a maximum-gain flow from entry cells to exit cells. It is solved exactly, at a cost bounded by
the length of a day regardless of traffic. The flows are then assigned to individual crossings in time order.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    max_by,
    pandas_udf,
    pmod,
    posexplode,
    sort_array,
    struct,
    unix_micros,
    when,
)

from doortally.functions.clock import DAY, DEFAULT_TZ, SECOND, local_micros
from doortally.functions.nulls import all_not_null
from doortally.functions.numbers import (
    array_literal,
    exact_sum,
    floor_to_multiple,
    integer_divide,
)
from doortally.models.kernels import (
    solve_max_gain_flows,
    compute_flow_offsets,
    lognormal_log_density,
    lognormal_range_above,
)
from doortally.operators.crossings import count_crossings_by_timestamp, split_crossings
from doortally.operators.ordered import Groups, HotGroups, apply_with_skew_handling
from doortally.operators.pairing import entry_exit_aggregates, dwell_us
from doortally.schemas import ZONE_KEYS, ZONE_DAY_KEYS
from doortally.workspace import checkpoint, get_shuffle_partitions

DAY_SECONDS = DAY // SECOND

# Search grid: medians from one second to one day, and standard deviations of the log dwell time.
CANDIDATE_MEDIANS = np.geomspace(1, DAY_SECONDS, 72)
CANDIDATE_SPREADS = np.array([0.2, 0.35, 0.55, 0.8, 1.1])

# Assumed probabilities that a camera misses a crossing or misclassifies a gender.
MISS_RATE = 0.05
MISREAD_RATE = 0.05

# Model resolution: cells per median stay (rounded up to whole seconds), and the quantization step for log odds.
CELLS_PER_STAY = 12
LOG_ODDS_STEP = 1 / 16

# Pairing cost varies a thousandfold between zone-days. Small tasks spread out the busy ones and avoid stragglers.
DAYS_PER_TASK = 250

_CROSSING_COLUMNS = ["id", "device", "gender", "time"]
_FLOW_COLUMNS = ["after", "size", "shift", "log_odds"]


def gender_sign(gender_col: str) -> Column:
    """Encode any feed's gender labels as +1 for male, -1 for female and 0 otherwise."""
    return (
        when(col(gender_col).isin("male", "Man"), 1)
        .when(col(gender_col).isin("female", "Woman"), -1)
        .otherwise(0)
    )


def pair_most_likely(
    crossings: DataFrame,
    tz: str = DEFAULT_TZ,
    miss_rate: float = MISS_RATE,
    misread_rate: float = MISREAD_RATE,
) -> DataFrame:
    """Return one row per stay, paired across cameras within each zone-day. Each crossing id is in exactly one row.

    A stay with a missed entry or exit has nulls on that side. ``median_minutes`` is the zone's fitted median stay.
    ``log_odds`` compares a pair with the hypothesis that both crossings' counterparts were missed. In a busy zone,
    other plausible matches also count in the pair's favour, so the odds describe a stay like this one rather than
    this exact entry and exit.
    """
    valid_crossings = split_crossings(
        crossings.where(all_not_null(*ZONE_KEYS)), tz
    ).withColumnRenamed("device_id", "device")
    events = checkpoint(
        valid_crossings.select(
            *ZONE_DAY_KEYS, *_CROSSING_COLUMNS, "is_entry"
        ).distinct()
    )
    models = checkpoint(
        events.select(ZONE_DAY_KEYS)
        .distinct()
        .join(fit_stay_distributions(events, tz, miss_rate), ZONE_KEYS)
    )

    cell_length = ceil(col("median_minutes") * 60 / CELLS_PER_STAY) * SECOND
    bucketed_events = events.join(models, ZONE_DAY_KEYS).withColumns(
        {
            "cell": floor_to_multiple(unix_micros("time"), cell_length),
            "sign": gender_sign("gender"),
        }
    )

    def add_row_number(df: DataFrame, groups: Groups) -> DataFrame:
        ranked = (
            groups.timeline(df, "cell", "sign", "time", "id")
            .sums_before(rank=lit(1))
            .rows
        )
        return ranked.select(*bucketed_events.columns, (col("rank") + 1).alias("place"))

    direction_keys = [*ZONE_DAY_KEYS, "is_entry"]
    stay_id = when(col("is_entry"), col("place")).otherwise(
        coalesce("entry_place", -col("place"))
    )
    stays = (
        apply_with_skew_handling(bucketed_events, direction_keys, add_row_number)
        .join(
            _match_exits_to_entries(
                bucketed_events, models.count(), miss_rate, misread_rate
            ),
            [*direction_keys, "place"],
            "left",
        )
        .groupBy(*ZONE_DAY_KEYS, "median_minutes", stay_id.alias("stay"))
        .agg(
            *entry_exit_aggregates(_CROSSING_COLUMNS),
            F.max("log_odds").alias("log_odds"),
        )
    )
    return _split_invalid_pairs(stays).withColumn("dwell_us", dwell_us())


def fit_stay_distributions(
    events: DataFrame, tz: str = DEFAULT_TZ, miss_rate: float = MISS_RATE
) -> DataFrame:
    """Fit a log-normal dwell time distribution per zone, returning its ``median_minutes`` and ``spread``."""
    medians, sigmas = (
        axis.ravel() for axis in np.meshgrid(CANDIDATE_MEDIANS, CANDIDATE_SPREADS)
    )
    # Dwell time bin edges in whole clock seconds. Each bin is about 10% wider than the previous one.
    lags = np.unique(np.geomspace(0.4, DAY_SECONDS, 120).round())

    def score_day(
        exit_probs: np.ndarray,
        seconds: np.ndarray,
        entries: np.ndarray,
        exits: np.ndarray,
    ) -> np.ndarray:
        """Return the Poisson log-likelihood of a day's exits under each candidate distribution."""
        cumulative_entries = np.append(0, entries.cumsum()).astype("float32")
        uncensored_entries = cumulative_entries[
            np.searchsorted(seconds, DAY_SECONDS - (lags[:-1] + lags[1:]) / 2, "right")
        ]
        score = -(1 - miss_rate) * (uncensored_entries * np.diff(lags)) @ exit_probs
        for batch in np.array_split(np.flatnonzero(exits), len(exits) // 4096 + 1):
            entries_by_lag = -np.diff(
                cumulative_entries[
                    np.searchsorted(seconds, seconds[batch, None] - lags, "right")
                ]
            )
            expected = (1 - miss_rate) * entries_by_lag @ exit_probs + miss_rate * (
                cumulative_entries[-1] + 1
            ) / DAY_SECONDS
            score += exits[batch] @ np.log(expected)
        return score

    @pandas_udf("array<double>")
    def score_days(*columns: pd.Series) -> pd.Series:
        # Compute the per-second exit probability in each bin, with one column per candidate.
        z_grid = np.linspace(-8, 8, 4001)
        unnormalized_cdf = np.cumsum(np.exp(-(z_grid**2) / 2))
        cdf_at_lags = np.interp(
            np.log(np.maximum(lags - 0.5, 1e-9)[:, None] / medians) / sigmas,
            z_grid,
            unnormalized_cdf,
        )
        exit_probs = (
            (
                np.diff(cdf_at_lags / unnormalized_cdf[-1], axis=0)
                / np.diff(lags)[:, None]
            )
            .round(12)
            .astype("float32")
        )
        return pd.Series([score_day(exit_probs, *day) for day in zip(*columns)])

    second_of_day = integer_divide(pmod(local_micros("time", tz), lit(DAY)), SECOND)
    best_candidate = max_by("candidate", struct("score", "candidate"))
    return (
        _collect_zone_day_arrays(
            count_crossings_by_timestamp(
                events.withColumn("time", second_of_day), ZONE_DAY_KEYS
            ),
            ["time", "entries", "exits"],
        )
        .select(
            *ZONE_KEYS,
            posexplode(score_days("time", "entries", "exits")).alias(
                "candidate", "score"
            ),
        )
        .groupBy(*ZONE_KEYS, "candidate")
        .agg(F.round(F.sum("score"), 3).alias("score"))
        .groupBy(ZONE_KEYS)
        .agg(
            array_literal(medians / 60, "double")[best_candidate].alias(
                "median_minutes"
            ),
            array_literal(sigmas, "double")[best_candidate].alias("spread"),
        )
    )


def _match_exits_to_entries(
    bucketed_events: DataFrame,
    num_zone_days: int,
    miss_rate: float,
    misread_rate: float,
) -> DataFrame:
    """Map each matched exit's ``place`` (its row number in cell order within the zone-day) to its ``entry_place``."""
    gender_correlation = (1 - 2 * misread_rate) ** 2

    def solve_day(
        median_minutes: float,
        sigma: float,
        is_entry: np.ndarray,
        *cell_arrays: np.ndarray,
    ) -> tuple:
        (sign_in, second_in, entries), (sign_out, second_out, exits) = (
            [column[mask] for column in cell_arrays] for mask in (is_entry, ~is_entry)
        )
        # The null hypothesis is that both crossings' counterparts were missed. Its likelihood grows with the exit
        # rate, but so does the number of plausible matches: the exits within the distribution's effective width.
        median = 60 * median_minutes
        exits_per_second = (exits.sum() + 1) / max(np.ptp(cell_arrays[1]), 3600)
        plausible_matches = 1 + exits_per_second * median * sigma * np.sqrt(
            2 * np.pi * np.e
        )
        null_log_likelihood = np.log(
            miss_rate**2 * exits_per_second / (1 - miss_rate) / plausible_matches
        )

        def log_odds(source: np.ndarray | int, sink: np.ndarray | slice) -> np.ndarray:
            dwell_log_density = lognormal_log_density(
                second_out[sink] - second_in[source], median, sigma
            )
            return (
                dwell_log_density
                + np.log1p(sign_in[source] * sign_out[sink] * gender_correlation)
                - null_log_likelihood
            )

        # Within a cell, exits are sorted by gender rather than time, so binary search needs the running max and min.
        min_dwell, max_dwell = lognormal_range_above(
            null_log_likelihood - np.log1p(gender_correlation), median, sigma
        )
        band_starts = np.searchsorted(
            np.maximum.accumulate(second_out), second_in + min_dwell
        ).tolist()
        band_ends = np.searchsorted(
            np.minimum.accumulate(second_out[::-1])[::-1], second_in + max_dwell
        ).tolist()

        def get_band(source: int) -> tuple[int, np.ndarray]:
            return band_starts[source], np.round(
                log_odds(source, slice(band_starts[source], band_ends[source]))
                / LOG_ODDS_STEP
            )

        sources, sinks, sizes = (
            np.array(solve_max_gain_flows(get_band, entries, exits), int)
            .reshape(-1, 3)
            .T
        )
        entry_offsets = compute_flow_offsets(entries, sources, sizes)
        exit_offsets = compute_flow_offsets(exits, sinks, sizes)
        return (
            exit_offsets,
            sizes,
            entry_offsets - exit_offsets,
            log_odds(sources, sinks),
        )

    @pandas_udf(
        "after array<bigint>, size array<bigint>, shift array<bigint>, log_odds array<double>"
    )
    def solve_days(*columns: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(map(solve_day, *columns)), columns=_FLOW_COLUMNS)

    model_columns = ["median_minutes", "spread"]
    mean_offset_us = exact_sum(unix_micros("time") - col("cell")) / count("*")
    cells = bucketed_events.groupBy(
        *ZONE_DAY_KEYS, *model_columns, "is_entry", "cell", "sign"
    ).agg(
        ((col("cell") + mean_offset_us.cast("double")) / SECOND).alias("second"),
        count("*").alias("count"),
    )
    min_tasks = num_zone_days // DAYS_PER_TASK
    zone_days = _collect_zone_day_arrays(
        cells,
        ["is_entry", "cell", "sign", "second", "count"],
        *model_columns,
        min_tasks=min_tasks,
    )
    solved = zone_days.select(
        *ZONE_DAY_KEYS,
        solve_days(*model_columns, "is_entry", "sign", "second", "count").alias(
            "flows"
        ),
    )
    flows = solved.select(*ZONE_DAY_KEYS, "flows.*").select(
        *ZONE_DAY_KEYS, inline(arrays_zip(*_FLOW_COLUMNS))
    )
    exits = HotGroups(tuple(ZONE_DAY_KEYS)).unfold(flows, "place")
    entry_place = (col("place") + col("shift")).alias("entry_place")
    return exits.select(
        *ZONE_DAY_KEYS, lit(False).alias("is_entry"), "place", entry_place, "log_odds"
    )


def _split_invalid_pairs(stays: DataFrame) -> DataFrame:
    """Split pairs with a non-positive dwell time, which flows within one cell can produce, into unmatched rows."""
    columns = [
        *(f"{name}_{side}" for name in _CROSSING_COLUMNS for side in ("in", "out")),
        "log_odds",
    ]

    def mask_except(suffix: str) -> Column:
        return struct(
            *(
                when(lit(name.endswith(suffix)), col(name)).alias(name)
                for name in columns
            )
        )

    rows = when(
        dwell_us() <= 0, array(mask_except("_in"), mask_except("_out"))
    ).otherwise(array(mask_except("")))
    return stays.select(*ZONE_DAY_KEYS, "median_minutes", inline(rows))


def _collect_zone_day_arrays(
    counts: DataFrame, columns: list[str], *extra_keys: str, min_tasks: int = 1
) -> DataFrame:
    """Aggregate each zone-day's counts into one array per column, sorted by ``columns``."""
    spark = counts.sparkSession
    # The data is small but CPU-intensive to process, so repartition explicitly to use all cores.
    num_partitions = max(
        min_tasks,
        min(get_shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism),
    )
    return (
        counts.repartition(num_partitions, *ZONE_DAY_KEYS)
        .groupBy(*ZONE_DAY_KEYS, *extra_keys)
        .agg(sort_array(collect_list(struct(columns))).alias("day"))
        .select(*ZONE_DAY_KEYS, *extra_keys, *(f"day.{name}" for name in columns))
    )
