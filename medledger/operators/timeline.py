"""State over time: the last event before a day, and periods without overlaps.

A key may have any number of events or periods.  They are first reduced to at most a few rows per key and day,
so what a window sorts per key is bounded by the length of the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Day numbers that stand for an open start and an open end.
NO_START, NO_END = -10 ** 8, 10 ** 8


def last_event(days: DataFrame, events: DataFrame, key: str, day: str, value: str, same_day: bool = False) -> DataFrame:
    """``key``, ``day`` of the distinct ``days``, each with the ``value`` of the key's latest event before that day.

    ``events`` has one row per key and day.  With ``same_day`` an event of the day itself counts.  Days without
    an earlier event are left out, and so are rows without a key or a day.
    """
    asked = days.select(key, day).distinct().withColumn(value, F.lit(None).cast(events.schema[value].dataType))
    both = asked.withColumn("__asks", F.lit(True)).unionByName(events.select(key, day, value).withColumn("__asks", F.lit(False)))
    first = F.col("__asks") if same_day else ~F.col("__asks")
    before = Window.partitionBy(key).orderBy(day, first).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = both.where(F.col(key).isNotNull() & F.col(day).isNotNull()).withColumn(
        value, F.last(value, ignorenulls=True).over(before))
    return carried.where(F.col("__asks") & F.col(value).isNotNull()).select(key, day, value)


def disjoint_periods(periods: DataFrame, key: str, first: Column, last: Column, label: str) -> DataFrame:
    """Longest periods during which the set of labels in force stays the same: key, start_date, end_date, labels.

    ``first`` and ``last`` are dates, both included; NULL leaves that side open.  Periods may overlap and repeat;
    those that end before they start are ignored.  A NULL label covers its days without naming anything.
    Days without any period are in no row.  Each label's days are summed up as steps, one per day, then the steps
    of all labels cut the key's time into segments, and equal neighbours are merged.
    """
    start = F.coalesce(F.unix_date(first), F.lit(NO_START))
    stop = F.coalesce(F.unix_date(last) + 1, F.lit(NO_END))
    ranges = periods.where(F.col(key).isNotNull()).select(key, F.col(label).alias("label"), start.alias("a"), stop.alias("b"))
    steps = (ranges.where("a < b").select(key, "label", F.inline(F.array(
        F.struct(F.col("a").alias("at"), F.lit(1).alias("step")), F.struct(F.col("b").alias("at"), F.lit(-1).alias("step")))))
        .groupBy(key, "label", "at").agg(F.sum("step").alias("step")).where("step <> 0"))
    by_label = Window.partitionBy(key, "label").orderBy("at")
    held = steps.withColumn("now", F.sum("step").over(by_label))
    held = held.withColumn("before", F.col("now") - F.col("step")).where((F.col("now") == 0) | (F.col("before") == 0))
    spans = held.withColumn("until", F.lead("at").over(by_label)).where("now > 0").select(key, "label", "at", "until")

    cuts = spans.select(key, F.explode(F.array("at", "until")).alias("cut")).distinct()
    segments = cuts.withColumn("next", F.lead("cut").over(Window.partitionBy(key).orderBy("cut"))).where("next IS NOT NULL")
    filled = (segments.join(spans, key).where("at <= cut AND until >= next").groupBy(key, "cut", "next")
              .agg(F.sort_array(F.collect_set("label")).alias("labels")))
    in_order = Window.partitionBy(key).orderBy("cut")
    goes_on = (F.lag("next").over(in_order) == F.col("cut")) & (F.lag("labels").over(in_order) == F.col("labels"))
    runs = filled.withColumn("fresh", F.when(goes_on, 0).otherwise(1)).withColumn("run", F.sum("fresh").over(in_order))
    merged = runs.groupBy(key, "run").agg(F.min("cut").alias("a"), F.max("next").alias("b"), F.first("labels").alias("labels"))
    return merged.select(key, F.when(F.col("a") != NO_START, F.date_from_unix_date("a")).alias("start_date"),
                         F.when(F.col("b") != NO_END, F.date_from_unix_date(F.col("b") - 1)).alias("end_date"), "labels")
