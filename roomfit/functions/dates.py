"""Date expressions of the matching job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomfit.functions.text import col_of


def roll_stale_date(c: Column | str, run_year: int, days: int = 365) -> Column:
    """Move a wanted move-in date that lies in an earlier year forward once.

    The date part (text before the first space) gains ``days`` days and keeps
    the text after the first space.  A stale value without a time part gives
    NULL.  Values of the run year or later, NULL and unparseable text stay as
    they are.
    """
    c = col_of(c)
    space = F.instr(c, " ")
    day = F.substring_index(c, " ", 1).try_cast("date")
    rolled = F.concat(F.date_add(day, days).cast("string"), F.lit(" "), F.substr(c, space + 1))
    rolled = F.when(space > 0, rolled)
    return F.when(F.year(day) < F.lit(run_year), rolled).otherwise(c)


def run_stamp(run_ts: str) -> Column:
    """The run time as ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.date_format(F.to_timestamp(F.lit(run_ts)), "yyyy-MM-dd HH:mm:ss")
