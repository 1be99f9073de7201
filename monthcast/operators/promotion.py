"""How much more is sold at deeper discounts, apart from series and season.

The logarithm of the volume is regressed on the discount with a constant per
series and per month.  Series constants vanish when each series' mean is
subtracted.  What is left of the months are as many unknowns as the calendar
has months; Spark sums up their equations, and they are solved on the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthcast.functions.values import clamp


def discount_effect(panel: DataFrame, catalog: DataFrame) -> DataFrame:
    """(category, n_rows, volume_ratio, std_error): volume at a discount ten points deeper, relative to that without.

    Rows with a positive volume and a known discount count.  The standard error
    is that of the slope, clustered by series.  Both are NULL where the rows
    don't determine the slope.
    """
    same = F.col("category").eqNullSafe(F.col("of"))
    used = panel.where((F.col("volume") > 0) & F.col("discount_in_percent").isNotNull()).join(catalog.select("sku", "category"), "sku", "left")
    series = Window.partitionBy("agency", "sku")
    x, y = clamp("discount_in_percent", 0, 100), F.log("volume")
    rows = used.select("category", "agency", "sku", "date", x.alias("x"), y.alias("y")).withColumns(
        {"n": F.count("x").over(series), "xc": F.col("x") - F.avg("x").over(series), "yc": F.col("y") - F.avg("y").over(series)}
    )
    # For two months of one series, the means add -1/n to their common equation.
    held = rows.groupBy("category", "agency", "sku", "n").agg(F.collect_list("date").alias("dates"))
    pairs = held.select("category", (-1 / F.col("n")).alias("w"), F.explode("dates").alias("a"), "dates").select("category", "w", "a", F.explode("dates").alias("b"))
    cross = pairs.groupBy("category", "a", "b").agg(F.sum("w").alias("w")).collect()
    single = rows.groupBy("category", "date").agg(F.count("x").alias("n"), F.sum("xc").alias("x"), F.sum("yc").alias("y")).collect()
    effects = _month_effects(cross, single)

    months = panel.sparkSession.createDataFrame(effects, "of string, date date, ex double, ey double")
    left = rows.join(F.broadcast(months), (rows["date"] == months["date"]) & same).withColumns(
        {"rx": F.col("xc") - F.col("ex") + F.avg("ex").over(series), "ry": F.col("yc") - F.col("ey") + F.avg("ey").over(series)}
    )
    # A series' sums suffice for the slope and, with the slope known, for its share of the error.
    sums = left.groupBy("category", "agency", "sku").agg(
        F.count("rx").alias("n"), F.sum(F.col("rx") * F.col("rx")).alias("xx"), F.sum(F.col("rx") * F.col("ry")).alias("xy"), F.sum(F.col("x") * F.col("x")).alias("raw")
    )
    slope = F.try_divide("sxy", "sxx")
    total = sums.groupBy("category").agg(
        F.sum("n").alias("n_rows"), F.sum("xx").alias("sxx"), F.sum("xy").alias("sxy"), F.sum("raw").alias("raw"),
        *[F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}") for a, b in (("xx", "xx"), ("xx", "xy"), ("xy", "xy"))],
    )
    squares = F.col("xy_xy") - 2 * slope * F.col("xx_xy") + slope * slope * F.col("xx_xx")
    known = F.col("sxx") > 1e-10 * F.col("raw")
    return total.select(
        "category", "n_rows", F.when(known, F.exp(10 * slope)).alias("volume_ratio"),
        F.when(known, F.sqrt(F.greatest(squares, F.lit(0.0))) / F.col("sxx")).alias("std_error"),
    )


def _month_effects(cross: list, single: list) -> list[tuple]:
    """(category, month, effect on discount, effect on volume) from sums per month and pair of months."""
    own: dict = {}
    for r in single:
        own.setdefault(r["category"], []).append(r)
    out = []
    for category, rows in own.items():
        place = {r["date"]: i for i, r in enumerate(rows)}
        matrix = np.diag([float(r["n"]) for r in rows])
        for r in (r for r in cross if r["category"] == category):
            matrix[place[r["a"]], place[r["b"]]] += r["w"]
        found = np.linalg.lstsq(matrix, np.array([[r["x"], r["y"]] for r in rows]), rcond=1e-10)[0]
        out += [(category, r["date"], float(e[0]), float(e[1])) for r, e in zip(rows, found, strict=True)]
    return out
