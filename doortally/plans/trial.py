"""Temporary targets for queries that run a job only to return its output."""

from datetime import datetime

from pyspark.sql import SparkSession

from doortally.jobs.warehouse import Warehouse
from doortally.sources.database import Connection
from doortally.sources.feeds import Source
from doortally.workspace import (
    is_single_machine,
    create_local_scratch_dir,
    create_scratch_folder,
)

# Load timestamp for rows written by trial runs. Fixed so that results are reproducible.
TRIAL_CLOCK = datetime.fromisoformat("2024-03-18 00:00:00+07:00")


def set_up_trial_run(spark: SparkSession, folder: str) -> tuple[Source, Warehouse]:
    """Return a source for the tables in ``folder`` and an empty warehouse scoped to this Spark application."""
    return Source(spark, folder), Warehouse(spark, create_scratch_folder(spark))


def create_scratch_database(spark: SparkSession) -> Connection:
    """Create an empty embedded Derby database. Derby ships with Spark and needs no server."""
    if not is_single_machine(spark):
        raise ValueError(
            "Executors cannot reach an embedded database. Pass a Connection to a shared one."
        )
    folder = create_local_scratch_dir(spark)
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", f"{folder}/derby.log"
    )
    return Connection(f"jdbc:derby:{folder}/database;create=true")
