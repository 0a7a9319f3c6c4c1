"""Helpers for intermediate results, stored in the cluster's shared folder so that they survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import unquote, urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from doortally.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder deleted on process exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_single_machine(spark):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
            )
        folder = _get_local_temp_folder()
    checkpoint_dir = sc.getCheckpointDir()
    if not checkpoint_dir or urlparse(folder).path.rstrip("/") not in checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def _get_local_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="doortally-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under the shared folder. It is deleted when the application exits."""
    return files.make_temporary_folder(spark, get_shared_folder(spark))[0]


def create_local_scratch_dir(spark: SparkSession) -> str:
    """Create a local scratch folder, under the shared folder if that is local, and return its filesystem path."""
    if (
        urlparse(files.get_qualified_uri(spark, get_shared_folder(spark))).scheme
        != "file"
    ):
        return _get_local_temp_folder()
    return unquote(
        urlparse(files.get_qualified_uri(spark, create_scratch_folder(spark))).path
    )


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create an empty folder under the shared folder and delete it when the context exits."""
    folder, cleanup = files.make_temporary_folder(spark, get_shared_folder(spark))
    try:
        yield folder
    finally:
        cleanup()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to reliable storage and truncate the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost blocks are recomputed from the lineage."""
    rows.persist()
    try:
        # Materialize the cache up front so that concurrent actions don't each compute the same uncached blocks.
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle.

    Returns their results in order. If an action fails, the others still finish before its exception is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
