"""Reading and writing reading tables as CSV or Parquet.

CSV is written without a header and read back with the declared schema.  The
options keep every value exact on the way through text: RFC 4180 quoting,
no trimming of leading or trailing spaces, an empty string written as ``""``
and a null as nothing, timestamps to the microsecond and UTF-8 throughout.
With ``one_line`` texts may hold line breaks, too: they are written as ``\\n``
and ``\\r`` (a backslash as ``\\b``), so every row stays on one line and large
files can still be read by several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from gridstats.schema import READINGS
from gridstats.sources.tables import read_path

FORMATS = ("csv", "parquet")

# Options shared by both sides of a CSV round trip: RFC 4180 quoting, no
# trimming, timestamps to the microsecond, UTF-8.
_CSV_COMMON = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}
# Writing: a null is an unquoted empty field, an empty string is "".
CSV_WRITE_OPTIONS = dict(_CSV_COMMON, nullValue="", emptyValue='""')
# Reading: only an unquoted empty field is null (the parser reports it as the
# NUL marker below); a quoted empty field stays an empty string.
CSV_READ_OPTIONS = dict(_CSV_COMMON, nullValue="\u0000", emptyValue="", mode="PERMISSIVE")


def _check_format(fmt: str) -> str:
    fmt = fmt.lower()
    if fmt not in FORMATS:
        raise ValueError(f"unknown file format {fmt!r}; expected one of {FORMATS}")
    return fmt


# In this order when reading; writing goes the other way.  After a backslash comes one of these letters, never a backslash.
_LINE_SIGNS = {"\n": "\\n", "\r": "\\r", "\\": "\\b"}


def _signs(df: DataFrame, changes: list[tuple[str, str]]) -> DataFrame:
    texts = {f.name: F.col(f"`{f.name}`") for f in df.schema if isinstance(f.dataType, StringType)}
    for old, new in changes:
        texts = {name: F.replace(text, F.lit(old), F.lit(new)) for name, text in texts.items()}
    return df.withColumns(texts)


def read_readings(
    spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType = READINGS, multiline: bool = False, one_line: bool = False
) -> DataFrame:
    """Read readings from CSV or Parquet with a declared schema.

    ``multiline`` allows line breaks inside quoted CSV values at the price of
    reading each CSV file in one task; leave it off for splittable scans.
    ``one_line`` restores the texts of CSV files written with it.
    """
    fmt = _check_format(fmt)
    options = dict(CSV_READ_OPTIONS, multiLine=str(multiline).lower()) if fmt == "csv" else {}
    found = read_path(spark, path, schema, fmt, options)
    return _signs(found, [(sign, text) for text, sign in _LINE_SIGNS.items()]) if one_line and fmt == "csv" else found


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "errorifexists",
    partition_by: Sequence[str] | None = None,
    single_file: bool = False,
    dynamic_overwrite: bool = False,
    one_line: bool = False,
) -> None:
    """Write ``df`` as CSV (header-less, lossless options) or Parquet.

    By default an existing ``path`` is an error, so nothing already stored
    there is replaced; pass ``mode="overwrite"`` to replace it.
    ``dynamic_overwrite`` replaces only the partitions present in ``df``
    (used for the partitioned state tables a job maintains).
    ``single_file`` coalesces to one task and is meant for small result
    tables only.  ``one_line`` keeps every CSV row on one line, whatever its texts hold.
    """
    fmt = _check_format(fmt)
    if one_line and fmt == "csv":
        df = _signs(df, list(reversed(_LINE_SIGNS.items())))
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("overwrite" if dynamic_overwrite else mode)
    if fmt == "csv":
        writer = writer.options(**CSV_WRITE_OPTIONS)
    if dynamic_overwrite:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(path)
