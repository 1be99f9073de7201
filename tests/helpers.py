import datetime as dt

from pyspark.sql import types as T

PANEL_SCHEMA = T.StructType(
    [
        T.StructField("agency", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("price_regular", T.DoubleType()),
        T.StructField("price_actual", T.DoubleType()),
        T.StructField("discount_in_percent", T.DoubleType()),
        T.StructField("avg_max_temp", T.DoubleType()),
    ]
)


def month(y, m):
    return dt.date(y, m, 1)


def series(spark, volumes, start=(2020, 1), agency="A1", sku="S1", price=10.0, discount=0.0):
    """A made-up panel with one series of consecutive months holding ``volumes``."""
    rows = []
    y, m = start
    for v in volumes:
        rows.append((agency, sku, month(y, m), None if v is None else float(v), price, price, discount, 20.0))
        m += 1
        if m > 12:
            y, m = y + 1, 1
    return spark.createDataFrame(rows, PANEL_SCHEMA)


def by_date(df, col):
    return [r[col] for r in df.orderBy("date").collect()]
