"""NumPy kernels that run on executors over the counts of one zone-day or one confidence range."""

import sys
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def solve_max_gain_flows(
    get_band: Callable[[int], tuple[int, np.ndarray]],
    supply: np.ndarray,
    demand: np.ndarray,
) -> list[tuple[int, int, int]]:
    """Return the ``(row, column, amount)`` flows that maximize total gain, given integer gains per unit.

    ``get_band(row)`` returns the first column a row can send to and the gains from that column onwards. Flows cannot
    exceed a row's supply or a column's demand, and unassigned units gain 0. This is the transportation problem,
    solved by successive shortest paths: each row in turn sends flow along the cheapest augmenting path that ends at
    a column with spare capacity or leaves a unit unassigned. A search only scans the bands of the rows it reaches,
    so it never crosses a gap between bands.
    """
    capacity = demand.tolist()
    potential = [0.0] * len(demand)
    flows_by_column = defaultdict(dict)
    # Each column's search priority is packed into one integer, so a single minimum selects the next column and its
    # predecessor. From most to least significant: the distance, a saturation flag (a column with spare capacity ends
    # the search, so it sorts first), the column index, and the visit order of the row that reached it.
    # ``base_priority`` holds the part that depends only on the column.
    num_rows = len(supply)
    saturation_penalty = num_rows * len(demand)
    distance_scale = 2.0 * saturation_penalty
    base_priority = np.arange(len(demand), dtype=float) * num_rows
    priority = np.full(len(demand), np.inf)
    # NumPy adds a 0-d array much faster than a Python scalar.
    offset = np.zeros(())

    @lru_cache(maxsize=4096)
    def get_row_edges(row: int) -> tuple[int, int, np.ndarray, np.ndarray, np.ndarray]:
        """Return the bounds and costs of a row's band, and views of its columns' base and current priorities."""
        start, end_gains = get_band(row)
        end = start + len(end_gains)
        return (
            start,
            end,
            np.where(end_gains > 0, end_gains * -distance_scale, np.inf),
            base_priority[start:end],
            priority[start:end],
        )

    def find_augmenting_path(
        source_row: int,
    ) -> list[tuple[int, int | None, int | None]]:
        """Run Dijkstra's algorithm and return ``(row, from_column, to_column)`` moves, ending with ``source_row``."""
        parent_column = {}
        visited = {}
        low = len(capacity)
        high = 0
        best_unassigned = (0.0, source_row)
        rows, column, distance = [source_row], None, 0
        while True:
            for row in rows:
                if row in parent_column:
                    continue
                start, end, costs, band_base, band_priority = get_row_edges(row)
                row_distance = (
                    0
                    if column is None
                    else distance - costs.item(column - start) + potential[column]
                )
                candidates = costs + band_base
                offset[()] = row_distance + len(parent_column)
                candidates += offset
                np.minimum(band_priority, candidates, out=band_priority)
                parent_column[row] = column
                low = start if start < low else low
                high = end if end > high else high
                if row_distance <= best_unassigned[0]:
                    best_unassigned = min(best_unassigned, (row_distance, row))
            column = low + int(priority[low:high].argmin()) if low < high else None
            if (
                column is None
                or (min_priority := priority.item(column)) >= best_unassigned[0]
            ):
                distance, column = best_unassigned[0], None
                break
            distance = min_priority - min_priority % distance_scale
            visited[column] = distance, min_priority, base_priority.item(column)
            if capacity[column]:
                break
            rows, base_priority[column], priority[column] = (
                flows_by_column[column],
                np.inf,
                np.inf,
            )

        priority[low:high] = np.inf
        for visited_column, (column_distance, _, saved_base) in visited.items():
            potential[visited_column] -= distance - column_distance
            base_priority[visited_column] = saved_base + distance - column_distance
        rows_in_visit_order = list(parent_column)

        def get_parent_row(reached_column: int) -> int:
            return rows_in_visit_order[int(visited[reached_column][1] % num_rows)]

        row = best_unassigned[1] if column is None else get_parent_row(column)
        moves = [(row, parent_column[row], column)]
        while (column := moves[-1][1]) is not None:
            moves.append((row := get_parent_row(column), parent_column[row], column))
        return moves

    for source_row, remaining in enumerate(supply.tolist()):
        while remaining:
            moves = find_augmenting_path(source_row)
            end_column = moves[0][2]
            amount = min(
                remaining,
                remaining if end_column is None else capacity[end_column],
                *(
                    flows_by_column[from_column][row]
                    for row, from_column, _ in moves[:-1]
                ),
            )
            for row, from_column, to_column in moves:
                flows_by_column[to_column][row] = (
                    flows_by_column[to_column].get(row, 0) + amount
                )
                if from_column is not None:
                    flows_by_column[from_column][row] -= amount
                    if not flows_by_column[from_column][row]:
                        del flows_by_column[from_column][row]
            remaining -= amount
            if end_column is not None:
                capacity[end_column] -= amount
                if not capacity[end_column]:
                    base_priority[end_column] += saturation_penalty
    flows_by_column.pop(None, None)
    return sorted(
        (row, column, amount)
        for column, inflows in flows_by_column.items()
        for row, amount in inflows.items()
    )


def compute_flow_offsets(
    cell_counts: np.ndarray, flow_cells: np.ndarray, flow_sizes: np.ndarray
) -> np.ndarray:
    """Return each flow's starting offset across all cells, allocating units to flows in order within each cell."""
    sort_order = np.argsort(flow_cells, kind="stable")
    unused = cell_counts - np.bincount(flow_cells, flow_sizes, len(cell_counts)).astype(
        int
    )
    offsets = (unused.cumsum() - unused)[flow_cells]
    offsets[sort_order] += flow_sizes[sort_order].cumsum() - flow_sizes[sort_order]
    return offsets


def lognormal_log_density(
    value: np.ndarray, median: np.ndarray | float, sigma: np.ndarray | float
) -> np.ndarray:
    """Return the log-normal log-density, or negative infinity for non-positive values."""
    log_value = np.log(np.where(value > 0, value, 1.0))
    log_density = (
        -0.5 * ((log_value - np.log(median)) / sigma) ** 2
        - log_value
        - np.log(sigma * np.sqrt(2 * np.pi))
    )
    return np.where(value > 0, log_density, -np.inf)


def lognormal_range_above(
    min_log_density: float, median: float, sigma: float
) -> tuple[float, float]:
    """Return the interval on which the log-normal log-density exceeds ``min_log_density``."""
    mode = median * np.exp(-(sigma**2))
    log_half_width = sigma * np.sqrt(
        2
        * max(lognormal_log_density(np.array(mode), median, sigma) - min_log_density, 0)
    )
    return mode * np.exp(-log_half_width), mode * np.exp(log_half_width)


def pool_adjacent_violators(
    pools: Iterable[tuple[float, int, int]],
) -> list[tuple[float, int, int]]:
    """Merge adjacent ``(start, trials, successes)`` pools until their success rates are strictly increasing."""
    merged = []
    for start, trials, successes in pools:
        while merged and merged[-1][2] * trials >= successes * merged[-1][1]:
            start, prev_trials, prev_successes = merged.pop()
            trials = trials + prev_trials
            successes = successes + prev_successes
        merged.append((start, trials, successes))
    return merged
