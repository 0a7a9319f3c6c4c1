"""Scalability tests for filter pushdown, shuffle counts, skew handling and reliable checkpoints."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    expr,
    lit,
    shiftright,
    spark_partition_id,
    when,
)

from doortally import workspace
from doortally.operators.max_stay import pair_zone_max_stay
from doortally.operators.names import MasterTables, enrich_names
from doortally.operators.numbering import number_rows
from doortally.operators.ordered import (
    HOT_GROUP_SETTING,
    TASK_ROWS_SETTING,
    apply_with_skew_handling,
)
from doortally.operators.pairing import pair_fifo
from doortally.operators.tracks import number_appearances
from doortally.periods import Dates
from doortally.plans.catalog import QUERIES
from doortally.reports.dwell import pairing_policy_comparison
from doortally.schemas import TRACK_KEYS
from doortally.sources.feeds import Source
from tests.rows import crossing


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_partition_fraction(df) -> float:
    sizes = [
        size
        for _, size in df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def session(spark):
    """Return an isolated session whose configuration a test can safely change."""
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    isolated_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return isolated_session


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        *(
            (name, 1)
            for name in (
                "monitor_state",
                "monitor_peak",
                "zone_occupancy",
                "hourly_counter_traffic",
            )
        ),
        *(
            (name, 1)
            for name in (
                "pair_fifo",
                "pair_fifo_pooled",
                "pair_lifo_complete",
                "pair_earliest_entry",
            )
        ),
        *(
            (name, 2)
            for name in (
                "history_peak_day",
                "demographic_tracks",
                "far_visits",
                "split_reused_tracks",
            )
        ),
        ("camera_outages", 2),
    ],
)
def test_core_queries_scan_once_and_stay_in_the_jvm(spark, sample, name, shuffles):
    plan = get_executed_plan(QUERIES[name](spark, sample("sf0.001")))
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert plan.count("FileScan") - plan.count("BroadcastExchange") == 1
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


def test_date_range_filter_is_pushed_down(session, sample):
    readings = Source(session, sample("sf0.001")).line_counts()
    plan = get_executed_plan(
        readings.where(
            Dates.only(date(2024, 3, 4)).cover_instant("recording_time", "+07:00")
        )
    )
    assert (
        "GreaterThanOrEqual(recording_time" in plan
        and "LessThan(recording_time" in plan
    )


def test_master_tables_are_not_broadcast_above_threshold(session, sample):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    assert "Broadcast" not in get_executed_plan(
        QUERIES["monitor_peak"](session, sample("sf0.001"))
    )


@pytest.fixture
def unaided(session):
    """Return a session with auto-broadcast and AQE skew joins disabled and a hot-key threshold of 1,000 rows."""
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    session.conf.set(HOT_GROUP_SETTING, "1000")
    return session


def test_enrich_names_spreads_skewed_client_across_partitions(unaided):
    skewed_id = when(col("id") < 9000, 0).otherwise(col("id"))
    report_df = unaided.range(10_000).withColumns(
        {"client_id": skewed_id, "zone_id": skewed_id}
    )
    lookup_df = unaided.range(9500).select(
        col("id").cast("int"), col("id").cast("string").alias("name")
    )
    enriched_df = workspace.checkpoint(
        enrich_names(
            report_df, MasterTables(lookup_df, lookup_df.toDF("id", "zone_name"))
        )
    )
    names_match = "client_name <=> zone_name AND client_name <=> if(client_id < 9500, string(client_id), NULL)"
    assert (
        enriched_df.count()
        == enriched_df.where(names_match).distinct().count()
        == 10_000
    )
    assert get_max_partition_fraction(enriched_df) < 0.5


def test_number_appearances_spreads_identical_timestamps_across_partitions(unaided):
    seen_at = expr(
        "timestamp_ntz '2024-03-04 10:00:00' + if(id < 9990, interval 0 hour, interval 1 hour)"
    )
    frames = unaided.range(10_000).withColumns(
        {**dict.fromkeys(TRACK_KEYS, shiftright("id", 20)), "seen_at": seen_at}
    )
    numbered_df = workspace.checkpoint(number_appearances(frames))
    assert dict(numbered_df.groupBy("appearance_no").count().collect()) == {
        1: 9990,
        2: 10,
    }
    assert get_max_partition_fraction(numbered_df) < 0.55


def test_hot_group_is_split_across_partitions_and_preserves_order(session):
    session.conf.set(HOT_GROUP_SETTING, "1000")
    df = session.range(40_000).withColumn(
        "key", when(col("id") < 30_000, -1).otherwise(col("id"))
    )

    def add_rank_and_next_id(subset_df, groups):
        timeline = (
            groups.timeline(subset_df, "id")
            .sums_before(rank=lit(1))
            .backwards()
            .previous(following=col("id"))
        )
        return timeline.rows.select("key", "id", "rank", "following")

    hot_df = workspace.checkpoint(
        apply_with_skew_handling(df, ["key"], add_rank_and_next_id)
    ).where("key = -1")
    assert (
        hot_df.where("rank = id AND following <=> nullif(id + 1, 30000)").count()
        == 30_000
    )
    assert get_max_partition_fraction(hot_df) < 0.5


@pytest.mark.parametrize("count", [20_000, 80_000])
def test_partition_size_stays_bounded_as_unskewed_input_grows(spark, count):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "1000")
    df = session.range(count).withColumn("key", shiftright("id", 2))
    ranked_df = apply_with_skew_handling(
        df,
        ["key"],
        lambda subset_df, groups: groups.timeline(subset_df, "id")
        .sums_before(rank=lit(1))
        .rows,
    )
    correct_df = ranked_df.where("rank = id % 4")
    assert correct_df.count() == count
    assert get_max_partition_fraction(correct_df) * count < 1500


def test_each_pairing_policy_sorts_in_a_separate_stage(source_of):
    crossings = source_of(
        crossings=[crossing("10:00", "in"), crossing("10:01", "out")]
    ).crossings()
    union_subplan = get_executed_plan(pairing_policy_comparison(crossings)).partition(
        "Union"
    )[2]
    branches = [
        re.findall("Exchange|Window", branch)
        for branch in union_subplan.split("FileScan")
    ]
    assert [operators[0] for operators in branches if "Window" in operators] == [
        "Exchange"
    ] * 4


def test_max_stay_pairing_shuffles_and_sorts_once(source_of):
    crossings = source_of(
        crossings=[crossing("10:00", "in"), crossing("10:01", "out")]
    ).crossings()
    plan = get_executed_plan(pair_zone_max_stay(crossings))
    assert re.findall("Exchange|Sort|FileScan", plan) == [
        "Sort",
        "Exchange",
        "FileScan",
    ]


def test_duplicate_crossings_are_aggregated_then_expanded_in_parallel(
    session, source_of
):
    session.conf.set(HOT_GROUP_SETTING, "500")
    source_dir = source_of(
        crossings=[crossing("10:00", "in"), crossing("10:01", "out")] * 20_000
    ).folder
    pairs = pair_fifo(Source(session, source_dir).crossings())
    assert tuple(pairs.agg(count_distinct("pair_no"), F.max("pair_no")).first()) == (
        20_000,
        20_000,
    )
    assert get_max_partition_fraction(pairs) < 0.3


def test_rows_are_numbered_in_order_across_partitions(session):
    numbered_df = number_rows(
        session.range(10_000).repartition(3), [desc("id")], "number"
    )
    assert numbered_df.where("number = 10000 - id").count() == 10_000
    assert get_max_partition_fraction(numbered_df) < 0.3


def test_scratch_folder_is_created_under_configured_path(session, tmp_path):
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(workspace.SHARED_FOLDER_SETTING, str(tmp_path))
    assert workspace.create_scratch_folder(session).startswith(f"{tmp_path}/")


def test_checkpoint_raises_on_cluster_without_shared_folder(session, monkeypatch):
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.unset(workspace.SHARED_FOLDER_SETTING)
    monkeypatch.setattr(session.sparkContext, "master", "yarn")
    monkeypatch.setattr(session.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(ValueError, match="every executor"):
        workspace.checkpoint(session.range(1))
