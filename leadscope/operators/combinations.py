"""The simplest combinations of creative, source and profile with unusual lead quality.

Combinations are searched level by level: first single values, then pairs, and so on. Only those
are extended that are frequent and not unusual themselves, as all others have no larger one to
report. Each set of columns has at most 1 / ``min_share`` frequent combinations, however many leads
there are, so these may be sent to every task.

Values that pass the first level are numbered, columns with many of them first. A combination is
extended by later numbers only, and leads that agree in these are counted as one, so the table that
is searched shrinks with every level.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadscope import functions as lf
from leadscope.session import materialize

COLUMNS = ["WidgetName_Clean", "FormPages", "Partner", "State", "DebtBracket", "AddressScore", "PhoneScore", "IsCallCenter", "IsBranded"]


def _numbered_leads(leads: DataFrame, values: DataFrame) -> DataFrame:
    """Rows and good leads per set of numbers of ``values``, as an ascending array; other values are left out."""
    numbers = [f"_{c}" for c in COLUMNS]
    leads = leads.select(*COLUMNS, "IsGood")
    for c, number in zip(COLUMNS, numbers):
        leads = leads.join(F.broadcast(values.where(F.col(c).isNotNull()).select(c, F.col("Number").alias(number))), c, "left").drop(c)
    later = F.array_sort(F.array_compact(F.array(*numbers)))
    return leads.groupBy(later.alias("Later")).agg(F.count(F.lit(1)).alias("Rows"), F.coalesce(F.sum("IsGood"), F.lit(0)).cast("bigint").alias("Good"))


def _extended(cells: DataFrame) -> DataFrame:
    """Every combination with each of its later numbers added, and the numbers after that one."""
    each = cells.select("Combination", "Later", "Rows", "Good", F.posexplode("Later").alias("place", "number"))
    longer = F.concat("Combination", F.array("number")).alias("Combination")
    return each.select(longer, F.slice("Later", F.col("place") + 2, len(COLUMNS)).alias("Later"), "Rows", "Good")


def unusual_quality_combinations(
    leads: DataFrame, min_rows: int = 30, min_share: float = 0.001, high: float = 1.5, low: float = 0.5
) -> DataFrame:
    """Combinations of values with a good rate of ``high`` times that of all rows or more, or ``low`` times or less.

    A combination fixes one or more of ``COLUMNS``, never to null; the others are null in the result.
    It has ``min_rows`` rows and ``min_share`` of all rows at least, and no unusual combination is left
    when columns are dropped from it. Without any good lead the result is empty.
    """
    wide = "decimal(38,0)"
    times = lambda column, factor: F.col(column).cast(wide) * F.lit(factor).cast(wide)
    sums = [F.sum("Rows").alias("Rows"), F.sum("Good").alias("Good")]
    good_rows = F.coalesce(F.sum("IsGood"), F.lit(0)).cast("bigint").alias("Good")
    singles = leads.groupingSets([[], *[[c] for c in COLUMNS]], *COLUMNS).agg(F.grouping_id().alias("set"), F.count(F.lit(1)).alias("Rows"), good_rows)
    singles = materialize(singles)
    total = singles.where(F.col("set") == (1 << len(COLUMNS)) - 1).first()
    n, good = (total["Rows"], total["Good"]) if total else (0, 0)
    share, high_, low_ = (Fraction(str(x)) for x in (min_share, high, low))
    frequent = (F.col("Rows") >= min_rows) & (times("Rows", share.denominator) >= F.lit(n * share.numerator).cast(wide))
    above = times("Good", n * high_.denominator) >= times("Rows", good * high_.numerator)
    below = times("Good", n * low_.denominator) <= times("Rows", good * low_.numerator)

    singles = singles.where(F.coalesce(*[F.col(c).cast("string") for c in COLUMNS]).isNotNull() & frequent & F.lit(good > 0)).withColumn("unusual", above | below)
    result = singles.where("unusual").select(*COLUMNS, "Rows", "Good")
    values = singles.where("not unusual").withColumn("of_column", F.count(F.lit(1)).over(Window.partitionBy("set")))
    values = materialize(values.select(*COLUMNS, F.row_number().over(Window.orderBy(F.desc("of_column"), "set", *COLUMNS)).alias("Number")))
    if not values.isEmpty():
        found = []
        cells = materialize(_numbered_leads(leads, values)).withColumn("Combination", F.array().cast("array<int>"))
        cells, usual = _extended(cells), values.select(F.array("Number").alias("Combination"))
        for size in range(2, len(COLUMNS) + 1):
            counted = _extended(cells).groupBy("Combination").agg(*sums).where(frequent)
            smaller = F.transform("Combination", lambda number: F.array_remove("Combination", number))
            smaller = counted.select("Rows", "Good", F.col("Combination").alias("whole"), F.explode(smaller).alias("Combination"))
            kept = smaller.join(usual, "Combination", "left_semi").groupBy("whole", "Rows", "Good").count().where(F.col("count") == size)
            counted = materialize(kept.select(F.col("whole").alias("Combination"), "Rows", "Good").withColumn("unusual", above | below))
            found.append(counted.where("unusual"))
            usual = counted.where("not unusual").select("Combination")
            if size == len(COLUMNS) or usual.isEmpty():
                break
            cells = _extended(cells).where(F.size("Later") > 0).join(F.broadcast(usual), "Combination", "left_semi")
            cells = materialize(cells.groupBy("Combination", "Later").agg(*sums))
        named = reduce(DataFrame.unionByName, found).withColumn("Number", F.explode("Combination")).drop("unusual")
        named = named.join(F.broadcast(values), "Number").groupBy("Combination", "Rows", "Good").agg(*[F.max(c).alias(c) for c in COLUMNS])
        result = result.unionByName(named.drop("Combination"))
    rate = lf.rate_percent(F.col("Good"), F.col("Rows"))
    return result.select(*COLUMNS, "Rows", rate.alias("GoodRate"), (rate / F.lit(100.0 * good / n if good else None).cast("double")).alias("Lift"))
