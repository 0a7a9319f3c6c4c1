"""Lossless CSV exports that preserve whitespace and distinguish null (an empty field) from ``""``."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from doortally.sources import files

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Overwrite the export in ``folder``. Each task writes one file; sorted input stays sorted in file-name order."""
    files.require_replaceable(df.sparkSession, folder)
    df.write.options(**_CSV_OPTIONS).mode("overwrite").csv(folder)


def read_csv(
    spark: SparkSession, folder: str, columns: str, multi_line: bool = False
) -> DataFrame:
    """Read a CSV export. ``multi_line`` allows line breaks in values but makes the files non-splittable."""
    # Set nullValue to a sentinel that no field contains; otherwise the reader parses a quoted "" as null.
    reader = spark.read.schema(columns).options(
        **_CSV_OPTIONS, nullValue=uuid.uuid4().hex
    )
    return reader.options(multiLine=multi_line, mode="FAILFAST").csv(folder)
