"""CSV load and export with the upload's dialect: comma separator, one header
row, double-quote quoting with doubled quotes inside, '\\n' line ends.

White space is never trimmed, fields are matched by position against a
declared schema, and every Spark task writes its own part file, so export and
load both run in parallel across the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Zoneless timestamps keep every fractional digit on the way out and back.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
DATE_FORMAT = "yyyy-MM-dd"
READ_NULL_MARKER = "\u0000"
NULL_MARKERS = ("NULL", "\\N")

_DIALECT = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "lineSep": "\n",
}


def csv_export(df: DataFrame, path: str) -> str:
    """Write `df` as a folder of CSV part files; fails if `path` exists.

    NULL is written as an empty unquoted field and an empty string as "",
    so both survive a reload.
    """
    df.write.mode("errorifexists").options(**_DIALECT).option("quoteAll", "false").csv(path)
    return path


def csv_columns(spark: SparkSession, path: str) -> list[str]:
    """The column names in the header (of one file, where `path` has several)."""
    return spark.read.options(**_DIALECT).csv(path).columns


def csv_load(
    spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False, check_header: bool = False
) -> DataFrame:
    """Read CSV files by position into `schema`.

    `multi_line` allows quoted fields that contain line breaks; it reads each
    file in one task, so turn it on only for free text that may hold them.
    With `check_header`, a file whose header differs from the schema fails the load.
    Fields without a value are NULL, and so are the markers NULL and \\N and what
    does not parse as its column's type.  Whole numbers may be written as 491.0,
    and times with or without a fraction.  An empty
    unquoted field reads as NULL and a quoted "" as the empty string: the
    reader's NULL marker is set to a lone NUL character, so only the parser's
    "nothing between the separators" case maps to NULL.
    """
    texts = T.StructType([T.StructField(name, T.StringType()) for name in schema.names])
    rows = (
        spark.read.schema(texts)
        .options(**_DIALECT)
        .option("nullValue", READ_NULL_MARKER)
        .option("multiLine", "true" if multi_line else "false")
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", "false" if check_header else "true")
        .csv(path)
    )
    return rows.select(*[_typed(field).alias(field.name) for field in schema.fields])


def _typed(field: T.StructField) -> Column:
    text = F.col(f"`{field.name}`")
    text = F.when(~text.isin(*NULL_MARKERS), text)
    if isinstance(field.dataType, T.IntegralType):
        number = text.try_cast("decimal(38,10)")
        return F.when(number == F.floor(number), number).try_cast(field.dataType)
    return text.try_cast(field.dataType)
