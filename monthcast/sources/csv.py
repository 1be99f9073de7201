"""Headed CSV exports: a generic sink and the sales-panel reader.

CSV carries no types, so the reader always takes an explicit schema.  The
sales reader parses every field as text first and converts each column
itself, so the missing-value tokens other tools write ('NA', 'NaN', 'null',
empty) become NULL in numeric columns while text columns keep any
non-empty text, 'NA' included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthcast.sources.feed import FEED_SCHEMA, MEASURE_COLUMNS, require_columns

# Microseconds survive the round trip only with an explicit pattern.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
NUMERIC_NULL_TOKENS = ("", "NA", "NaN", "null")


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV folder, no index column; replaces earlier output and creates parents.

    Leading and trailing spaces are written as they are, so text such as a
    product code with a stray trailing space survives the round trip.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV folder with ``schema`` (columns by position); a missing path raises."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def _typed(name: str, kind: T.DataType):
    """The text column ``name`` as ``kind``; missing-value tokens are NULL in all but text."""
    c = F.col(f"`{name}`")
    if isinstance(kind, T.StringType):
        return F.when(c != "", c).alias(name)
    t = F.trim(c)
    t = F.when(~t.isin(*NUMERIC_NULL_TOKENS), t)
    if isinstance(kind, T.TimestampType):
        return F.to_timestamp(t, TIMESTAMP_FORMAT).alias(name)
    return t.cast(kind).alias(name)


def _kinds(raw: DataFrame, names: list[str]) -> list[T.StructField]:
    """Double, boolean or text for each column: the first that all its values can be."""
    if not names:
        return []
    kinds = {"double": T.DoubleType(), "boolean": T.BooleanType()}
    text = raw.select(*[_typed(n, T.StringType()) for n in names])
    present = {n: F.when(~F.trim(F.col(f"`{n}`")).isin(*NUMERIC_NULL_TOKENS), F.trim(F.col(f"`{n}`"))) for n in names}
    fits = [F.count_if(present[n].isNotNull() & present[n].try_cast(k).isNull()) == 0 for n in names for k in kinds]
    found = iter(text.agg(*[f.alias(f"_{i}") for i, f in enumerate(fits)]).first())
    fields = []
    for n in names:
        ok = [kind for kind in kinds.values() if next(found)]
        fields.append(T.StructField(n, ok[0] if ok else T.StringType()))
    return fields


def read_sales_csv(spark: SparkSession, path: str, schema: T.StructType = FEED_SCHEMA, absent_as_null: bool = True) -> DataFrame:
    """Read a headed sales export, its columns in any order, into ``schema``.

    Columns are matched by header name; a blank first header is the row
    index.  A missing required column is an error.  Any other missing column is
    NULL, or left out if it is a measure and ``absent_as_null`` is false.  Columns
    that ``schema`` lacks follow it, as numbers, booleans or text.
    """
    raw = (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    if raw.columns[0] == "_c0":
        raw = raw.withColumnRenamed("_c0", "row_idx")
    require_columns(raw)
    known = [
        _typed(f.name, f.dataType) if f.name in raw.columns else F.lit(None).cast(f.dataType).alias(f.name)
        for f in schema.fields
        if absent_as_null or f.name in raw.columns or f.name not in MEASURE_COLUMNS
    ]
    extras = _kinds(raw, [c for c in raw.columns if c not in schema.names])
    return raw.select(*known, *[_typed(f.name, f.dataType) for f in extras])
