"""JSON payloads read into a table with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def scan_json_records(spark: SparkSession, path: str, schema: StructType | str, multi_line: bool = False) -> DataFrame:
    """Records of JSON files under ``path``; one record per line, or whole-file arrays with
    ``multi_line``. The schema is given, never inferred, so fields keep their types and
    a malformed record becomes a row of NULLs instead of failing the read."""
    return spark.read.schema(schema).option("multiLine", multi_line).option("mode", "PERMISSIVE").json(path)
