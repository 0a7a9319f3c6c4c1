"""Tests for stored tables: overwrite semantics, idempotent reruns and recovery from interrupted writes."""

from datetime import date

import pytest
from pyspark.sql.functions import col, raise_error, when

from doortally.periods import Dates
from doortally.sources.changes import ChangeLog
from doortally.sources.csv_files import write_csv
from doortally.sources.store import DatePartitionedTable, Table
from tests.rows import values
from tests.stops import stopped_in_swap

SCHEMA = "date date, key int, value string"


@pytest.fixture
def table(spark, tmp_path):
    return DatePartitionedTable(spark, str(tmp_path / "table"), SCHEMA)


@pytest.fixture
def rows(spark):
    """Return a factory that builds a DataFrame from (day of March, key, value) tuples.

    The column order deliberately differs from the table schema.
    """

    def create_df(*records):
        values_sql = ", ".join(
            f"('{value}', {key}, make_date(2024, 3, {day or 'NULL'}))"
            for day, key, value in records
        )
        return spark.sql(f"SELECT * FROM VALUES {values_sql} AS t(value, key, date)")

    return create_df


def failing(rows):
    return rows.repartition(2).withColumn(
        "value", when(col("key") == 2, raise_error("lost")).otherwise("new")
    )


def test_missing_table_reads_as_empty_and_empty_append_is_noop(table, rows):
    table.append(rows((1, 1, "a")).limit(0))
    assert not table.exists()
    assert table.read().columns == ["date", "key", "value"]
    assert table.read().isEmpty()


def test_append_resolves_columns_by_name_and_keeps_null_dates(table, rows):
    table.append(rows((1, 1, "a"), (None, 2, "b")))
    assert values(table.read(), "date", "key", "value") == [
        (date(2024, 3, 1), 1, "a"),
        (None, 2, "b"),
    ]
    assert values(table.read_day(), "value") == ["a"]


def test_append_new_skips_existing_keys_without_writing_files(table, rows):
    table.append_new(rows((1, 1, "first"), (None, 2, "first")), ["key"])
    initial_files = set(table.read().inputFiles())
    table.append_new(rows((1, 1, "again"), (None, 2, "again")), ["key"])
    assert set(table.read().inputFiles()) == initial_files
    table.append_new(rows((1, 1, "again"), (1, 3, "new")), ["key"])
    assert values(table.read(), "value") == ["first", "first", "new"]


def test_replace_dates_clears_only_target_partitions(table, rows):
    table.append(rows((1, 1, "kept"), (2, 2, "old"), (3, 3, "old")))
    untouched_files = table.read({"2024-03-01"}).inputFiles()
    table.replace_dates(rows((2, 2, "new")), Dates(date(2024, 3, 2), date(2024, 3, 9)))
    assert values(table.read(), "value") == ["kept", "new"]
    assert table.read({"2024-03-01"}).inputFiles() == untouched_files
    assert values(table.spark.read.parquet(table.path), "value") == ["kept", "new"]


def test_put_batch_overwrites_same_batch_id(table, rows):
    for batch_id, value in [(0, "a"), (1, "first try"), (1, "b")]:
        table.put_batch(rows((1, batch_id, value)), batch_id)
    assert values(table.read(), "value") == ["a", "b"]


@pytest.mark.parametrize("write", ["replace_dates", "merge"])
def test_failed_write_preserves_existing_data(table, rows, write):
    table.append(rows((1, 1, "old"), (2, 2, "old")))
    dates = {"2024-03-01", "2024-03-02"}
    with pytest.raises(Exception, match="lost"):
        if write == "merge":
            table.merge(dates, failing)
        else:
            table.replace_dates(failing(rows((1, 1, ""), (2, 2, ""))), dates)
    assert values(table.read(), "value") == ["old", "old"]


@pytest.mark.parametrize("write", ["replace_dates", "merge"])
def test_interrupted_swap_exposes_new_rows_and_completes_on_next_write(
    table, rows, write
):
    table.append(
        rows((1, 1, "only copy"), (2, 2, "old"), (3, 3, "emptied"), (4, 4, "untouched"))
    )
    dates = {"2024-03-01", "2024-03-02", "2024-03-03"}
    with stopped_in_swap():
        if write == "merge":
            table.merge(
                dates,
                lambda existing_df: existing_df.filter("key < 3").replace("old", "new"),
            )
        else:
            table.replace_dates(rows((1, 1, "only copy"), (2, 2, "new")), dates)
    assert values(table.spark.read.parquet(table.path), "value") == ["untouched"]
    assert values(table.read(), "value") == ["new", "only copy", "untouched"]
    assert values(table.read({"2024-03-02"}), "value") == ["new"]

    table.append(rows((2, 5, "next")))
    assert values(table.spark.read.parquet(table.path), "value") == [
        "new",
        "next",
        "only copy",
        "untouched",
    ]


def test_replace_keeps_old_rows_on_failure_and_new_rows_on_interrupted_swap(
    spark, tmp_path, rows
):
    snapshot = Table(spark, str(tmp_path / "snapshot"), SCHEMA)
    snapshot.replace(rows((1, 1, "old")))
    with pytest.raises(Exception, match="lost"):
        snapshot.replace(failing(rows((1, 1, ""), (2, 2, ""))))
    assert values(snapshot.read(), "value") == ["old"]
    with stopped_in_swap():
        snapshot.replace(rows((1, 1, "new")))
    assert values(snapshot.read(), "value") == ["new"]


def test_change_log_appends_only_deltas_and_compacts_when_most_are_obsolete(
    spark, tmp_path, rows
):
    change_log = ChangeLog(spark, str(tmp_path / "changes"), SCHEMA)
    dates = {"2024-03-01"}
    change_log.add(
        rows(
            (1, 1, "twice"),
            (1, 1, "twice"),
            (1, 2, "same"),
            (1, 3, "a"),
            (2, 4, "other date"),
        )
    )

    def revise_and_count_log_rows(value):
        change_log.revise(
            dates,
            lambda existing_df: existing_df.filter("key > 1"),
            rows((1, 2, "same"), (1, 3, value)),
        )
        change_log.compact()
        assert values(change_log.read(), "value") == [
            value,
            "other date",
            "same",
            "twice",
            "twice",
        ]
        return change_log.log.read(dates).count()

    assert [revise_and_count_log_rows(value) for value in "abbcd"] == [4, 6, 6, 8, 3]


def test_refresh_snapshot_resets_ids_and_truncates_on_empty_input(
    spark, tmp_path, rows
):
    snapshot = Table(spark, str(tmp_path / "snapshot"), f"id bigint, {SCHEMA}")
    snapshot.refresh_snapshot(rows((1, 9, "gone")), ["key"])
    snapshot.refresh_snapshot(rows((1, 7, "b"), (1, 5, "a"), (1, 7, "b")), ["key"])
    assert values(snapshot.read(), "id", "value") == [(1, "a"), (2, "b"), (3, "b")]
    snapshot.refresh_snapshot(rows((1, 1, "")).limit(0), ["key"])
    assert snapshot.exists() and snapshot.read().isEmpty()


def test_folder_with_unrelated_files_is_not_overwritten(spark, tmp_path, rows):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        Table(spark, str(tmp_path), SCHEMA).replace(rows((1, 1, "a")))
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_csv(rows((1, 1, "a")), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"
