"""CSV files with a declared schema: columns by header name, and no value lost on the way."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekcast.sources.tables import SchemaMismatch

# Stands for a quoted empty field while files are read, as Spark takes a plain empty one for null.
EMPTY = "empty"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def parsed(name: str, kind: T.DataType) -> Column:
    """The text column as ``kind``; a value that does not fit raises an error that names the column."""
    text = F.col(f"`{name}`")
    if isinstance(kind, T.StringType):
        return F.when(text == EMPTY, F.lit("")).otherwise(text)
    value = text.try_cast(kind)
    fits = value.isNotNull() & (text.rlike(ISO_DATE) if isinstance(kind, T.DateType) else F.lit(True))
    fault = F.concat(F.lit(f"column {name}: '"), F.regexp_replace(text, EMPTY, ""), F.lit(f"' is no {kind.simpleString()}"))
    return F.when(text.isNull() | fits, value).otherwise(F.raise_error(fault).cast(kind))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV files as ``schema``, whatever the order of their columns.

    An empty field is null, a quoted empty one an empty text. Fields may hold commas, doubled quotes and line
    breaks. A missing column, a value that does not fit its type or a row with too few or too many fields fails the
    load. All files under ``path`` must have the same header; further columns are ignored.
    """
    options = dict(header=True, multiLine=True, quote='"', escape='"', mode="FAILFAST", nullValue="", emptyValue=EMPTY, maxCharsPerColumn=-1)
    names = spark.read.csv(path, **options).columns
    missing = [f.name for f in schema if f.name not in names]
    if missing:
        raise SchemaMismatch(f"{path}: missing columns: {', '.join(missing)}")
    texts = T.StructType([T.StructField(n, T.StringType()) for n in names])
    rows = spark.read.schema(texts).csv(path, enforceSchema=False, **options)
    return rows.select(*[parsed(f.name, f.dataType).alias(f.name) for f in schema])
