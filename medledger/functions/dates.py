"""Text dates, ages and the report's legacy date-time text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_d8(c: str | Column) -> Column:
    """``yyyyMMdd`` text to a date; blank, malformed or impossible dates give NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def d8_blank(c: str | Column) -> Column:
    """True when the text date is blank ('' after trimming); NULL text is not blank."""
    return F.trim(_col(c)) == ""


def stored_between(c: str | Column, first: dt.date | Column | None = None,
                   last: dt.date | None = None) -> Column:
    """Coarse range test on stored ``yyyyMMdd`` text that the Parquet scan can apply.

    True for every text whose date is from ``first`` to ``last``.  Text with leading blanks sorts below
    all digits and passes too, so an exact test of the parsed date must follow.
    """
    text, test = _col(c), F.lit(True)
    if first is not None:
        day = F.lit(first) if isinstance(first, dt.date) else first
        test = test & ((text < "0") | (text >= F.date_format(day, "yyyyMMdd")))
    if last is not None:
        test = test & (text < (last + dt.timedelta(days=1)).strftime("%Y%m%d"))
    return test


def month_start(c: str | Column) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(c), "month")


def age_in_years(dob: str | Column, on: str | Column | dt.date) -> Column:
    """Completed years from ``dob`` to ``on``.

    A birthday counts once its month and day are reached, so 29 February is
    reached on 1 March in other years.  NULL when either date is NULL.
    """
    d = _col(dob)
    o = F.lit(on) if isinstance(on, dt.date) else _col(on)
    before_birthday = (F.month(o) * 100 + F.dayofmonth(o)) < (F.month(d) * 100 + F.dayofmonth(d))
    return (F.year(o) - F.year(d) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def start_timestamp(date_col: str | Column, hhmm: str | Column) -> Column:
    """Join a date and ``HHmm`` text into a timestamp; NULL when either is missing or invalid."""
    t = F.trim(_col(hhmm))
    valid = t.rlike(r"^([01][0-9]|2[0-3])[0-5][0-9]$")
    minutes = F.substring(t, 1, 2).cast("int") * 60 + F.substring(t, 3, 2).cast("int")
    base = F.to_timestamp_ntz(F.date_format(_col(date_col), "yyyy-MM-dd"))
    return F.when(valid & _col(date_col).isNotNull(),
                  base + F.make_dt_interval(F.lit(0), F.lit(0), minutes, F.lit(0)))


def legacy_datetime_text(ts: str | Column) -> Column:
    """The legacy ``mon dd yyyy hh:miAM`` text, e.g. ``Jan  5 2018  9:05AM``.

    Month abbreviation, day space-padded to two, four-digit year, hour on the
    12-hour clock space-padded to two, minutes, then AM or PM.
    """
    t = _col(ts)
    return F.when(t.isNotNull(), F.concat(
        F.date_format(t, "MMM"), F.lit(" "),
        F.lpad(F.dayofmonth(t).cast("string"), 2, " "), F.lit(" "),
        F.date_format(t, "yyyy"), F.lit(" "),
        F.lpad(F.date_format(t, "h"), 2, " "), F.lit(":"),
        F.date_format(t, "mm"),
        F.when(F.hour(t) < 12, F.lit("AM")).otherwise(F.lit("PM")),
    ))


def wall_clock(value: dt.datetime | dt.date) -> Column:
    """A zone-less timestamp literal (``timestamp_ntz``) holding exactly this wall-clock time.

    Built from ISO text, so neither the Python process's nor the session's
    time zone can shift it; compare zone-less columns only with these.
    """
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
