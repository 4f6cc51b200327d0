"""Loading the raw tables of a data folder with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cartwise.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """The stored file does not carry a column the job needs with a usable type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _compatible(stored: T.DataType, wanted: T.DataType) -> bool:
    if isinstance(wanted, T.ArrayType):
        return isinstance(stored, T.ArrayType) and _compatible(stored.elementType, wanted.elementType)
    if isinstance(wanted, (T.LongType, T.IntegerType)):
        return isinstance(stored, (T.LongType, T.IntegerType, T.ShortType, T.ByteType))
    if isinstance(wanted, T.TimestampType):
        return isinstance(stored, (T.TimestampType, T.TimestampNTZType))
    return type(stored) is type(wanted)


def validate_schema(stored: T.StructType, wanted: T.StructType, name: str) -> None:
    """Raise :class:`SchemaMismatch` unless every wanted column is stored with a compatible type."""
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in wanted.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif not _compatible(have[field.name], field.dataType):
            problems.append(f"column {field.name} is {have[field.name].simpleString()}, expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, schema: T.StructType, name: str = "table") -> DataFrame:
    """Read a Parquet table with an explicit schema after checking the stored schema.

    Only the schema's columns are read, so column pruning reaches the scan.
    """
    stored = spark.read.parquet(path).schema
    validate_schema(stored, schema, name)
    return spark.read.schema(schema).parquet(path)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir`` with its explicit schema."""
    return read_table(spark, table_path(data_dir, name), SCHEMAS[name], name)
