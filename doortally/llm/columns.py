"""Helpers for passing input columns through an operator without name collisions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType


def pack_row_struct(df: DataFrame, *, blank: str | None = None) -> Column:
    """Pack all columns into a struct named ``row`` so that they cannot collide with intermediate columns.

    The column named by ``blank`` keeps its position but is set to null. Use it for a large column that is passed
    outside the struct.
    """
    fields = [
        (
            lit(None).cast(field.dataType).alias(blank)
            if field.name == blank
            else col(_quote_identifier(field.name))
        )
        for field in df.schema
    ]
    return struct(*fields).alias("row")


def build_row_schema(df: DataFrame, columns_ddl: str) -> StructType:
    """Return a nullable schema with the ``row`` struct followed by the fields in ``columns_ddl``."""
    return StructType([df.schema["row"], *StructType.fromDDL(columns_ddl)]).toNullable()


def unpack_row_struct(df: DataFrame, result_columns: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_columns``, replacing any existing column of the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    columns |= {name: column.alias(name) for name, column in result_columns.items()}
    return df.select(*columns.values())


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
