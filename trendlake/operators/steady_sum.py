"""Sums of floating-point values that don't depend on the order in which tasks add them.

Adding doubles rounds at every step, so an ordinary sum or mean changes in its last
digits with the partitioning. Here every value is cut into whole numbers, which add
exactly in any order; only the few totals per size of value are rounded, in a fixed order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BAND_BITS = 20  # values whose binary exponents fall into the same band of this width share their totals
_PART_BITS = 18
_PARTS = 4  # one before the point and three behind it hold all 53 bits of a double
_LOWEST_BAND = -50


def steady_sum(df: DataFrame, value: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per ``keys`` (or once for the whole table) the ``total`` of a double column and ``n``, how many values it has.

    Equal rows give equal bits, however they are spread over files and tasks. NULLs are ignored; a total
    of no values is NULL. Values must be finite. What a value has below 2^-1054 isn't counted.
    The sums stay exact up to 2^42 rows per key.
    """
    # The logarithm of 0 is NULL, which F.greatest passes over.
    band = F.greatest(F.floor(F.log2(F.abs("value")) / _BAND_BITS), F.lit(_LOWEST_BAND))
    keyed = df.select(*(F.col(f"`{key}`").alias(f"key_{i}") for i, key in enumerate(keys)), F.col(value).alias("value"))
    names = [f"key_{i}" for i in range(len(keys))]
    cut = keyed.select(*names, band.cast("int").alias("band"), F.col("value").alias("left_over"))
    cut = cut.withColumn("left_over", F.col("left_over") * F.pow(F.lit(2.0), -_BAND_BITS * F.col("band")))
    parts = [f"part_{i}" for i in range(_PARTS)]
    for part in parts:
        cut = cut.withColumn(part, F.col("left_over").cast("bigint"))
        cut = cut.withColumn("left_over", (F.col("left_over") - F.col(part)) * 2.0**_PART_BITS)
    bands = cut.groupBy(*names, "band").agg(*(F.sum(part).alias(part) for part in parts), F.count(parts[0]).alias("n"))
    own = F.when(F.col("n") > 0, F.struct("band", _joined(parts).alias("total")))
    totals = F.transform(F.array_sort(F.collect_list(own)), lambda band_total: band_total["total"])
    total = F.aggregate(totals, F.lit(0.0), lambda done, more: done + more)
    summed = bands.groupBy(*names).agg(
        F.when(F.sum("n") > 0, total).alias("total"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")
    )
    return summed.select(*(F.col(name).alias(key) for name, key in zip(names, keys, strict=True)), "total", "n")


def _joined(parts: list[str]) -> Column:
    """The total of one band, its smallest part first."""
    scaled = reduce(lambda low, part: low / 2.0**_PART_BITS + F.col(part), reversed(parts[:-1]), F.col(parts[-1]).cast("double"))
    return scaled * F.pow(F.lit(2.0), _BAND_BITS * F.col("band"))
