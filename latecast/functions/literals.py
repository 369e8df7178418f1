"""Convert Python values to Spark literals.

Large literals are passed to Spark as a single JSON string that the optimizer constant-folds, not element by element.
"""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def sql_name(name: str) -> str:
    """Quote and escape a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    """Quote and escape a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def to_sql_string_literals(texts: Iterable[str]) -> str:
    """Format strings as a comma-separated list of SQL literals."""
    return ", ".join(map(sql_text, texts))


def sql_double(value: float | None) -> str:
    """Format a value as an exact SQL double. A bare ``0.1`` would be parsed as a decimal."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal of any length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows. Unlike ``createDataFrame``, reading it needs no Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(literal_array(rows, f"struct<{schema}>"))
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return create_literal_df(spark, [], schema).limit(0)
