"""Reshaping between result tables and long-format points.

:func:`to_points` unpivots each result row into one point per field with a
single ``inline`` over an array of structs (no self-union, one pass), putting
each value in the typed column that matches its Spark type.  A null value
gives no point.

:func:`pivot_points` turns points back into wide rows: one row per
(measurement, time, tag set) and one column per requested field.  It is a
single grouped aggregation with one conditional ``max`` per field, so
repeated identical points collapse and the plan needs one shuffle whatever
the number of fields.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VALUE_COLUMNS = ("value_double", "value_long", "value_string")
VALUE_TYPES = {"value_double": "double", "value_long": "bigint", "value_string": "string"}


def _value_column(dtype: T.DataType) -> str:
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        return "value_double"
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return "value_long"
    return "value_string"


def to_points(
    df: DataFrame,
    measurement: str | Column,
    ts: Column,
    tags: Mapping[str, Column],
    fields: Mapping[str, str],
    tags_as_map: bool = True,
) -> DataFrame:
    """Unpivot ``df`` into points.

    ``fields`` maps a field name to the column holding its value; ``tags``
    maps a tag key to a column.  With ``tags_as_map`` the tags are stored in
    one ``tags`` map (null tag values left out), otherwise each tag becomes
    a column named by its key.
    """
    schema = {f.name: f.dataType for f in df.schema.fields}
    structs = []
    for field, column in fields.items():
        target = _value_column(schema[column])
        values = [
            (F.col(column) if name == target else F.lit(None)).cast(VALUE_TYPES[name]).alias(name) for name in VALUE_COLUMNS
        ]
        structs.append(F.struct(F.lit(field).alias("field"), *values, F.col(column).isNull().alias("__null")))
    measurement_col = F.lit(measurement) if isinstance(measurement, str) else measurement
    if tags_as_map:
        entries = F.map_from_entries(
            F.filter(
                F.array(*[F.struct(F.lit(k).alias("key"), v.cast("string").alias("value")) for k, v in tags.items()]),
                lambda e: e["value"].isNotNull(),
            )
        )
        tag_cols = [entries.alias("tags")]
    else:
        tag_cols = [v.alias(k) for k, v in tags.items()]
    out = df.select(
        measurement_col.alias("measurement"),
        ts.alias("ts"),
        *tag_cols,
        F.inline(F.array(*structs)),
    )
    return out.where(~F.col("__null")).drop("__null")


def pivot_points(
    points: DataFrame,
    row_keys: Sequence[Column | str],
    fields: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Wide rows from points.

    ``row_keys`` identify a row (for example measurement, ts and tag
    columns).  ``fields`` maps an output column to (field name, value
    column).  A row lacking a field gets null; if one field holds several
    values in a row, the largest is taken.
    """
    aggs = [
        F.max(F.when(F.col("field") == F.lit(field), F.col(value_col))).alias(out)
        for out, (field, value_col) in fields.items()
    ]
    return points.groupBy(*row_keys).agg(*aggs)
