"""Tests for sharding, compared against a dynamic programming reference."""

import random
import re
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from doortally.llm import queries
from doortally.llm.sharding import assign_shards, find_minimax_cuts, write_shards
from tests.llm import corpus
from tests.llm.corpus import collect_records
from tests.rows import values

ROWS_SCHEMA = pa.schema({"id": "int64", "key": "string", "bytes": "int64"})


def compute_optimal_max_shard_size(sizes, num_shards):
    prefix_sums = list(accumulate(sizes, initial=0))
    best = prefix_sums
    for _ in range(num_shards - 1):
        best = [
            min(
                max(best[cut], prefix_sums[n] - prefix_sums[cut])
                for cut in range(n + 1)
            )
            for n in range(len(prefix_sums))
        ]
    return best[-1]


def compute_shard_sizes(spark, sizes, num_shards, detail):
    boundaries = list(accumulate(sizes))
    cuts = find_minimax_cuts(
        spark.createDataFrame(pa.table({"edge": boundaries})), num_shards, detail
    )
    assert len(cuts) == num_shards - 1 and set(cuts) <= set(boundaries)
    return [end - start for start, end in pairwise([0, *cuts, boundaries[-1]])]


def run_assign_shards(spark, rows, num_shards):
    table = pa.Table.from_pylist(
        [dict(zip(ROWS_SCHEMA.names, row, strict=True)) for row in rows], ROWS_SCHEMA
    )
    rows = corpus.with_clashing_columns(spark.createDataFrame(table).repartition(3))
    return assign_shards(rows, num_shards, col("bytes"), col("key"), ["id"])


@pytest.mark.parametrize(
    ("seed", "shards", "detail"),
    [(0, 1, 4), (1, 2, 4), (2, 5, 4), (3, 12, 30), (4, 7, 10_000)],
)
def test_max_shard_size_is_optimal_at_any_detail_level(spark, seed, shards, detail):
    rng = random.Random(seed)
    sizes = [int(rng.paretovariate(1.1) * 20) for _ in range(400)]
    assert max(
        compute_shard_sizes(spark, sizes, shards, detail)
    ) == compute_optimal_max_shard_size(sizes, shards)


def test_shards_stay_balanced_with_remainder_or_skewed_group(spark):
    assert Counter(compute_shard_sizes(spark, [1] * 41, 10, 100)) == {4: 9, 5: 1}
    assert compute_shard_sizes(spark, [1] * 30 + [1000] + [1] * 10, 5, 100) == [
        10,
        10,
        10,
        1000,
        10,
    ]


def test_groups_are_not_split_and_slots_follow_sort_order(fragmented, tmp_path):
    rng = random.Random(5)
    rows = [
        (n, "hot" if n % 3 == 0 else f"k{rng.randrange(300)}", rng.randrange(1, 50))
        for n in range(900)
    ]
    rows += [rows[1], (None, "k1", 5), (901, None, None), (902, None, -4)]
    result = run_assign_shards(fragmented, rows, 6)
    sharded_rows = sorted(
        collect_records(result), key=lambda row: (row["shard"], row["slot"])
    )
    corpus.assert_clashing_columns_preserved(sharded_rows)

    expected = sorted(
        rows, key=lambda row: (row[1] or "", -1 if row[0] is None else row[0])
    )
    assert [(row["id"], row["key"], row["bytes"]) for row in sharded_rows] == expected
    assert len({(row["key"], row["shard"]) for row in sharded_rows}) == len(
        {row["key"] for row in sharded_rows}
    )

    write_shards(result, str(tmp_path / "shards"))
    for shard in range(6):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert (
            slots == list(range(sum(row["shard"] == shard for row in sharded_rows)))
            and slots
        )


def test_handles_fewer_groups_than_shards_and_empty_input(spark):
    result = run_assign_shards(spark, [(1, "a", 5), (2, "a", 5), (3, "b", 1)], 4)
    assert values(result, "id", "shard", "slot") == [(1, 0, 0), (2, 0, 1), (3, 1, 0)]
    assert run_assign_shards(spark, [], 4).isEmpty()


def test_sample_data_yields_forty_balanced_shards_without_python_udfs(spark, sample):
    result = queries.document_shards(spark, sample("sf0.1"))
    shard_sizes = defaultdict(int)
    for row in collect_records(result):
        shard_sizes[row["shard"]] += row["size"]
    assert sorted(shard_sizes) == list(range(40)) and min(
        shard_sizes.values()
    ) > 0.8 * max(shard_sizes.values())
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition",
        result._jdf.queryExecution().executedPlan().toString(),
    )
