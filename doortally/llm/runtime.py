"""What the operators need from the cluster: this code on every executor, and reliable places for results."""

import functools
import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import doortally
from doortally.llm.arrays import release_memory
from doortally.sources import files
from doortally.workspace import create_scratch_folder, temporary_folder

Batches = Iterator[pa.RecordBatch]

# Small row groups let several tasks share a file, and bound what a reader holds of long rows.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": 16 << 20}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable in the executors' Python workers, whether or not it is installed there."""
    package = Path(doortally.__file__).parent
    packed = io.BytesIO()
    # Run from an archive, the library was submitted with the application and is everywhere already.
    if spark.sparkContext in _SHIPPED_CONTEXTS or not package.is_dir():
        return
    with zipfile.ZipFile(packed, "w") as archive:
        for module in sorted(package.rglob("*.py")):
            archive.writestr(
                str(module.relative_to(package.parent)), module.read_bytes()
            )
    location = f"{create_scratch_folder(spark)}/{package.name}-{uuid.uuid4().hex}.zip"
    files.write_bytes(spark, location, packed.getvalue())
    spark.sparkContext.addPyFile(location)
    _SHIPPED_CONTEXTS.add(spark.sparkContext)


def map_batches(
    rows: DataFrame, step: Callable[..., Batches], schema: StructType | str, **arguments
) -> DataFrame:
    """Pass each partition through ``step(batches, **arguments)`` as Arrow batches."""
    ship_library(rows.sparkSession)

    def run(batches: Batches) -> Batches:
        yield from step(batches, **arguments)
        release_memory()

    # Query plans show this name.
    run.__name__ = step.__name__
    return rows.mapInArrow(run, schema)


def store(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Compute ``rows`` once, into a compressed table in the shared folder that lasts as long as the application.

    Unlike a checkpoint, the table lets later steps read only the columns they need.
    """
    spark = rows.sparkSession
    location = f"{folder or create_scratch_folder(spark)}/{uuid.uuid4().hex}"
    rows.write.options(**_PARQUET_OPTIONS).parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove each action's shuffle files when it ends, and not whenever the garbage is next collected."""
    earlier = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if earlier != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, earlier)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A ``store`` whose tables are removed at the end of the block."""
    with temporary_folder(spark) as folder:
        yield functools.partial(store, folder=folder)
