"""Fault injection for simulating an interrupted table write."""

from contextlib import contextmanager

import pytest

from doortally.sources.store import DatePartitionedTable, Table


@contextmanager
def stopped_in_swap():
    """Interrupt the enclosed block after a table's old rows are deleted but before the new rows are copied in."""

    def truncate_and_interrupt(table, replaced_dates):
        for folder in [table._folder(day) for day in replaced_dates] or [table.path]:
            table._read([]).drop(*table.partitioning).write.parquet(
                folder, mode="overwrite"
            )
        raise KeyboardInterrupt

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        for table_cls in (Table, DatePartitionedTable):
            patch.setattr(table_cls, "_copy_in", truncate_and_interrupt)
        yield
