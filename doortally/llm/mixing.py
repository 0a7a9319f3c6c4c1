"""Resample sources to target shares of the total word count, using entropy balancing.

Among all sampling rates (expected copies per document) that meet each source's target, this finds those closest,
in relative entropy, to taking every document once. The convex dual has one multiplier per source, its *tilt*, and
a document's rate is ``min(exp(tilt * size), max_copies)``. A downsampled source therefore repeats no documents and
an upsampled source drops none. The change falls mostly on long documents, which adjusts the most words while
affecting the fewest documents. See Hainmueller, "Entropy Balancing for Causal Effects" (2012).
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    floor,
    least,
    lit,
    log,
    pmod,
    struct,
    when,
    xxhash64,
)

from doortally.functions.numbers import array_literal
from doortally.llm.columns import unpack_row_struct, pack_row_struct
from doortally.llm.ordering import add_prefix_sums
from doortally.llm.runtime import working_tables
from doortally.llm.words import word_count

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]

# Bounds the per-source targets and tilts, which are collected to the driver and broadcast.
MAX_SOURCES = 200_000

_MAX_NEWTON_STEPS = 100
_HASH_RANGE = 1 << 52
# exp() of this underflows to zero, so it serves as the tilt of a source that is excluded entirely.
_ZERO_RATE_TILT = -1000.0


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size`` in words, its source's ``source_size`` and ``target``, its ``rate`` and ``copies``.

    A budget of ``scale`` times the total word count is allocated to the sources by ``weights``: either a mapping, in
    which missing sources have zero weight, or a function of all source names sorted by code point. Null is a valid
    source and sorts last. Each target is capped at ``max_copies`` times its source's size, and the excess is
    redistributed to the other sources by weight.

    ``copies`` is the rate rounded down or up so that each source's word count is within half a document of its
    target, and usually within a few words. It depends on the seed, but not on row order or partitioning. Rows with
    the same source, id and text are rounded together as one document. A text that is null or has no words gets zero
    copies. Texts are never shuffled.
    """
    if scale < 0 or max_copies < 1:
        raise ValueError(
            "The scale can't be negative, and at least one copy must be allowed."
        )
    uniform_draw = (
        pmod(xxhash64("doc_id", "text", lit(seed)), lit(_HASH_RANGE)) + 0.5
    ) / _HASH_RANGE
    source = col("source").cast("string").alias("source")
    rows = docs.select(
        pack_row_struct(docs),
        source,
        word_count(col("text")).alias("size"),
        uniform_draw.alias("draw"),
    )

    with working_tables(docs.sparkSession) as persist:
        doc_stats = persist(rows.drop("row"))
        names, sizes = _collect_source_sizes(doc_stats)
        source_weights = (
            [weights.get(name, 0) for name in names]
            if isinstance(weights, Mapping)
            else weights(names)
        )
        targets = allocate_capped_shares(
            Fraction(str(scale)) * sum(sizes),
            source_weights,
            [max_copies * size for size in sizes],
        )

        doc_stats = _add_source_index(doc_stats.filter("size > 0"), names)
        tilts = _solve_tilts(
            persist(doc_stats.groupBy("number", "size").count()),
            sizes,
            targets,
            max_copies,
        )
        rate = _sampling_rate(tilts, max_copies)
        cutoffs, corrections = _plan_rounding(
            doc_stats.withColumn("rate", rate), targets
        )

    is_correction = coalesce(
        _pareto_rank() == _lookup_by_source(corrections), lit(False)
    )
    rounds_up = _is_within_cutoff(_pareto_rank(), cutoffs) != is_correction
    output_columns = {
        "size": col("size"),
        "source_size": _lookup_by_source(sizes, "bigint"),
        "target": _lookup_by_source(targets),
        "rate": col("rate"),
        "copies": (floor("rate") + rounds_up.cast("int")).cast("int"),
    }
    return unpack_row_struct(
        _add_source_index(rows, names).withColumn("rate", rate), output_columns
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus: each row, unchanged, repeated according to its ``copies`` from ``plan_mix``."""
    plan = plan_mix(
        docs.select(pack_row_struct(docs), "doc_id", "text", "source"),
        weights,
        scale,
        max_copies,
        seed,
    )
    return unpack_row_struct(
        plan.select("row", explode(array_repeat(lit(0), col("copies")))), {}
    )


def allocate_capped_shares(
    total: Fraction | float, weights: Sequence[float], limits: Sequence[int]
) -> list[float]:
    """Split ``total`` in proportion to ``weights``, capping each share at its limit. Any remainder is unallocated."""
    if not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("Weights must be finite and not negative.")
    entries = [
        (i, Fraction(weight), limit)
        for i, (weight, limit) in enumerate(zip(weights, limits, strict=True))
    ]
    remaining = Fraction(total)
    remaining_weight = sum(weight for _, weight, _ in entries)
    shares = [0.0] * len(entries)
    # Process entries in the order they reach their limit, so that their excess is redistributed to the rest.
    for i, weight, limit in sorted(
        (entry for entry in entries if entry[1]), key=lambda entry: entry[2] / entry[1]
    ):
        share = min(remaining * weight / remaining_weight, limit)
        shares[i], remaining, remaining_weight = (
            float(share),
            remaining - share,
            remaining_weight - weight,
        )
    return shares


@dataclass
class _NewtonSolver:
    """Newton's method on one source's dual, falling back to bisection when a step would leave the bracket."""

    target: float
    low: float
    high: float
    tilt: float = 0.0

    def improve(self, expected_words: float, slope: float) -> bool:
        """Update the tilt, given its expected word count and that count's derivative. Return False if converged."""
        if abs(expected_words - self.target) <= 1e-6 * self.target:
            return False
        self.low, self.high = (
            (self.tilt, self.high)
            if expected_words < self.target
            else (self.low, self.tilt)
        )
        next_tilt = (
            self.tilt + (self.target - expected_words) / slope if slope else math.nan
        )
        self.tilt = (
            next_tilt
            if self.low < next_tilt < self.high
            else (self.low + self.high) / 2
        )
        return True


def _solve_tilts(
    histogram: DataFrame, sizes: list[int], targets: list[float], max_copies: int
) -> list[float]:
    """Solve for each source's tilt. Each step gets the gradient and Hessian from one aggregation of the histogram."""
    max_tilt = math.log(max_copies) + 1
    solvers = [_NewtonSolver(target, _ZERO_RATE_TILT, max_tilt) for target in targets]
    for solver, size in zip(solvers, sizes, strict=True):
        if not 0 < solver.target < max_copies * size:
            solver.tilt = max_tilt if solver.target else _ZERO_RATE_TILT
    for _ in range(_MAX_NEWTON_STEPS):
        tilts = [solver.tilt for solver in solvers]
        expected_words = _sampling_rate(tilts, max_copies) * col("count") * col("size")
        slope = when(
            _lookup_by_source(tilts) * col("size") <= math.log(max_copies),
            expected_words * col("size"),
        ).otherwise(0)
        sums = (
            histogram.groupBy("number")
            .agg(F.sum(expected_words), F.sum(slope))
            .collect()
        )
        # Round the sums to mask differences caused by floating-point summation order.
        if not sum(
            solvers[source_idx].improve(*(float(f"{value:.8g}") for value in values))
            for source_idx, *values in sums
        ):
            return tilts
    raise ArithmeticError("The rates of the mix did not converge.")


def _sampling_rate(tilts: list[float], max_copies: int) -> Column:
    return when(
        col("size") > 0,
        least(exp(_lookup_by_source(tilts) * col("size")), lit(max_copies)),
    ).otherwise(0)


def _pareto_rank() -> Column:
    """Return the Pareto sampling rank, logit(draw) - logit(fractional part of the rate). Lower ranks round up first."""
    fraction = col("rate") - floor("rate")
    return when(
        fraction > 0,
        log(col("draw") / (1 - col("draw"))) - log(fraction / (1 - fraction)),
    )


def _plan_rounding(
    doc_rates: DataFrame, targets: list[float]
) -> tuple[list[float | None], list[float | None]]:
    """Return each source's Pareto rank cutoff for rounding up, and the rank of one document to round the other way."""
    doc_rates = doc_rates.withColumn("reluctance", _pareto_rank())
    candidate_size = when(col("reluctance").isNotNull(), col("size")).otherwise(0)
    sums = (
        doc_rates.groupBy("number")
        .agg(F.sum(floor("rate") * col("size")), F.sum(candidate_size))
        .collect()
    )
    residuals = list(targets)
    candidate_sizes = [0] * len(targets)
    for source_idx, floor_words, candidate_words in sums:
        residuals[source_idx], candidate_sizes[source_idx] = (
            targets[source_idx] - floor_words,
            candidate_words,
        )

    candidates = (
        doc_rates.dropna(subset="reluctance")
        .groupBy("number", "reluctance")
        .agg(F.sum("size").alias("size"))
    )
    candidates = add_prefix_sums(
        candidates, ["number", "reluctance"], {"before": col("size")}
    )
    midpoint = (
        col("before")
        - _lookup_by_source(list(accumulate(candidate_sizes, initial=0)), "bigint")
        + col("size") / 2
    )
    rounded_up = candidates.filter(midpoint <= _lookup_by_source(residuals))
    cutoffs = [None] * len(targets)
    for source_idx, cutoff, added_words in (
        rounded_up.groupBy("number").agg(F.max("reluctance"), F.sum("size")).collect()
    ):
        cutoffs[source_idx], residuals[source_idx] = (
            cutoff,
            residuals[source_idx] - added_words,
        )
    return cutoffs, _find_rounding_corrections(candidates, cutoffs, residuals)


def _find_rounding_corrections(
    candidates: DataFrame, cutoffs: list[float | None], missing: list[float]
) -> list[float | None]:
    """Return, per source, the Pareto rank of the document whose flipped rounding most reduces the error, if any."""
    delta = when(_is_within_cutoff(col("reluctance"), cutoffs), -col("size")).otherwise(
        col("size")
    )
    corrections = candidates.withColumn(
        "miss", F.abs(_lookup_by_source(missing) - delta)
    )
    corrections = corrections.filter(col("miss") < F.abs(_lookup_by_source(missing)))
    best_ranks = dict(
        corrections.groupBy("number")
        .agg(F.min(struct("miss", "reluctance"))["reluctance"])
        .collect()
    )
    return [best_ranks.get(source_idx) for source_idx in range(len(cutoffs))]


def _is_within_cutoff(rank: Column, cutoffs: list[float | None]) -> Column:
    return coalesce(rank <= _lookup_by_source(cutoffs), lit(False))


def _collect_source_sizes(doc_stats: DataFrame) -> tuple[list[str | None], list[int]]:
    sizes = dict(
        doc_stats.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    )
    if len(sizes) > MAX_SOURCES:
        raise ValueError(
            f"A mix can have {MAX_SOURCES} sources at most. Group them first."
        )
    names = sorted(sizes, key=lambda name: (name is None, name))
    return names, [sizes[name] for name in names]


def _add_source_index(rows: DataFrame, names: list[str | None]) -> DataFrame:
    """Add a ``number`` column holding the index of each row's source in ``names``."""
    table = pa.table(
        {
            "name": pa.array(names, pa.string()),
            "number": pa.array(range(len(names)), pa.int32()),
        }
    )
    source_lookup = broadcast(rows.sparkSession.createDataFrame(table))
    return rows.join(source_lookup, col("source").eqNullSafe(col("name"))).drop("name")


def _lookup_by_source(
    values: Sequence[float | None], element_type: str = "double"
) -> Column:
    return array_literal(values, element_type)[col("number")]
