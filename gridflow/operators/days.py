"""Which days of a unit a partial profile needs.

The last row of a day is integrated up to the unit's next row, which lies on the
next day that has a plan or an accepted instruction, however far away.  So a
unit-day can be computed from its own rows and the first minute of that next
day; nothing before it matters.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridflow.functions.time import ntz_lit
from gridflow.operators.segments import clean_segments, day_pieces

SPAN = ("unit_id", "from_time", "from_level", "to_time", "to_level")


def with_data(levels: DataFrame, acceptances: DataFrame) -> DataFrame:
    """Every unit and day with a planned or accepted minute, once.  Only the five
    columns of a segment are read, and repeated rows need no earlier pass."""
    rows = levels.where(F.col("record_type") == "PN").select(*SPAN).union(acceptances.select(*SPAN))
    return day_pieces(clean_segments(rows)).select("unit_id", "day").distinct()


def _touches(first, last):
    """Rows with a minute between two days; a segment's end counts as one."""
    return (F.to_date("to_time") >= first) & (F.to_date("from_time") <= last)


def between(levels: DataFrame, acceptances: DataFrame, pairs: DataFrame, start=None, end=None) -> tuple[DataFrame, DataFrame, DataFrame, Callable]:
    """The rows that a profile of ``[start, end)`` needs, and a function that keeps
    the unit-days it needs of tables with ``unit_id`` and ``day``."""
    tables = (levels, acceptances, pairs)
    if start is None and end is None:
        return (*tables, lambda df: df)
    first = F.lit("0001-01-01").cast("date")
    if start is not None:
        first = F.to_date(ntz_lit(start))
        tables = tuple(t.where(F.col("to_time") >= first.cast("timestamp_ntz")) for t in tables)
    if end is None:
        return (*tables, lambda df: df.where(F.col("day") >= first))
    last = F.to_date(F.timestamp_add("MICROSECOND", F.lit(-1), ntz_lit(end)))
    # one row per unit with later data: its next day, from segments that reach past the range
    later = [t.where(F.col("to_time") >= F.date_add(last, 1).cast("timestamp_ntz")) for t in tables[:2]]
    following = with_data(*later).where(F.col("day") > last).groupBy("unit_id").agg(F.min("day").alias("next_day"))

    def rows(df: DataFrame) -> DataFrame:
        near = _touches(first, last) | _touches(F.col("next_day"), F.col("next_day"))
        return df.join(following, "unit_id", "left").where(near).drop("next_day")

    def within(df: DataFrame) -> DataFrame:
        near = F.col("day").between(first, last) | (F.col("day") == F.col("next_day"))
        return df.join(following, "unit_id", "left").where(near).drop("next_day")

    return (*map(rows, tables), within)


def affected(changes: DataFrame, levels: DataFrame, acceptances: DataFrame) -> DataFrame:
    """What changed rows (``unit_id``, ``from_time``, ``to_time``) alter: ``unit_id``,
    ``day`` and ``wanted``, which is false for days whose first minute alone is
    needed.

    A changed day alters itself and the unit's previous day with data, whose last
    row ends where it begins."""
    touched = changes.where("to_time >= from_time").select(
        "unit_id", F.explode(F.sequence(F.to_date("from_time"), F.to_date("to_time"))).alias("day")).distinct()
    units = touched.select("unit_id").distinct()
    known = with_data(levels.join(units, "unit_id", "left_semi"), acceptances.join(units, "unit_id", "left_semi"))
    both = known.withColumn("known", F.lit(1)).unionByName(touched.withColumn("touched", F.lit(1)), allowMissingColumns=True)
    marked = both.groupBy("unit_id", "day").agg(F.max("known").isNotNull().alias("known"), F.max("touched").isNotNull().alias("touched"))
    # one row per day of a unit, so these windows stay small
    by_day = Window.partitionBy("unit_id").orderBy("day")
    after = by_day.rowsBetween(1, Window.unboundedFollowing)
    # of the days after this one up to the next with data, whether any has changed
    next_known = F.min(F.when(F.col("known"), F.col("day"))).over(after)
    next_touched = F.min(F.when(F.col("touched"), F.col("day"))).over(after)
    wanted = marked.withColumn("wanted", F.col("touched") | F.coalesce(next_touched <= F.coalesce(next_known, next_touched), F.lit(False)))
    previous = F.lag("wanted").over(by_day)
    return wanted.withColumn("needed", F.col("wanted") | (F.col("known") & F.coalesce(previous, F.lit(False)))).where("needed").select("unit_id", "day", "wanted")
