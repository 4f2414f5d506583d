"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.model import ALLOWED_STATUSES, MONEY_SUM, RunContext

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
_ASCII_TRIM = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$"


def col(name: str | Column) -> Column:
    return F.col(name) if isinstance(name, str) else name


def ascii_trim(c: str | Column) -> Column:
    """Trim ASCII white space only; no-break and zero-width spaces are kept."""
    return F.regexp_replace(col(c), _ASCII_TRIM, "")


def fold_status(c: str | Column = "status") -> Column:
    """ASCII-trimmed, lower-cased status (null stays null)."""
    return F.lower(ascii_trim(c))


def normalized_status(c: str | Column = "status") -> Column:
    """The allowed status a raw spelling folds to, or null when it folds to none."""
    folded = fold_status(c)
    return F.when(folded.isin(*ALLOWED_STATUSES), folded)


def status_stratum(c: str | Column = "status") -> Column:
    """Normalized status with every other spelling grouped as 'other'."""
    return F.coalesce(normalized_status(c), F.lit("other"))


def is_allowed_status(c: str | Column = "status") -> Column:
    """Exact membership in the status domain: case, spaces and invisible characters count."""
    return col(c).isin(*ALLOWED_STATUSES)


def is_curated() -> Column:
    """The silver filter: a positive amount and a status."""
    return (F.col("amount") > 0) & F.col("status").isNotNull()


def money_sum(c: str | Column = "amount") -> Column:
    """Exact decimal sum, 0.00 when there are no values."""
    return F.coalesce(F.sum(col(c)), F.lit(0).cast(MONEY_SUM))


def sum_when(cond: Column, c: str | Column = "amount") -> Column:
    return money_sum(F.when(cond, col(c)))


def count_when(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def ratio(num: Column, den: Column) -> Column:
    """num / den as double; null when the denominator is zero or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def run_timestamp(ctx: RunContext) -> Column:
    """The run instant as a timestamp literal, independent of the session time zone."""
    return F.lit(ctx.run_ts_text).cast("timestamp")


def as_of_date(ctx: RunContext) -> Column:
    return F.lit(ctx.as_of_text).cast("date")


_MICROS_PER_DAY = 86_400_000_000


def _utc_day_and_micros(c: str | Column) -> tuple[Column, Column]:
    """The UTC day number (since 1970-01-01) of an instant and the microseconds into that day.

    Computed from epoch microseconds, so neither the session time zone nor a
    daylight-saving change can shift it.
    """
    micros = F.unix_micros(col(c))
    day = F.floor(micros / F.lit(_MICROS_PER_DAY))
    return day, micros - day * F.lit(_MICROS_PER_DAY)


def utc_date(c: str | Column) -> Column:
    """The UTC calendar date of an instant."""
    day, _ = _utc_day_and_micros(c)
    return F.date_from_unix_date(day.cast("int"))


def utc_wallclock(c: str | Column) -> Column:
    """The UTC wall-clock time of an instant, as a timestamp without time zone."""
    day, into = _utc_day_and_micros(c)
    date = F.date_from_unix_date(day.cast("int"))
    seconds = (into % F.lit(60_000_000)).cast("decimal(16,0)") / F.lit(1_000_000)
    return F.make_timestamp_ntz(
        F.year(date),
        F.month(date),
        F.dayofmonth(date),
        F.floor(into / F.lit(3_600_000_000)).cast("int"),
        (F.floor(into / F.lit(60_000_000)) % 60).cast("int"),
        seconds.cast("decimal(8,6)"),
    )


def utc_midnight(c: str | Column) -> Column:
    """The instant of UTC midnight starting the day of an instant."""
    day, _ = _utc_day_and_micros(c)
    return F.timestamp_micros(day * F.lit(_MICROS_PER_DAY))


def month_start(c: str | Column) -> Column:
    return F.trunc(col(c), "month")


def decimal_text(c: str | Column) -> Column:
    """A decimal written with exactly two places and no grouping."""
    return col(c).cast("decimal(38,2)").cast("string")


def instant_text(c: str | Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' in UTC, plus '.ffffff' only when the fraction is non-zero."""
    wall = utc_wallclock(c)
    base = F.date_format(wall, "yyyy-MM-dd HH:mm:ss")
    micros = F.unix_micros(col(c)) % 1_000_000
    return F.when(micros == 0, base).otherwise(F.concat(base, F.lit("."), F.date_format(wall, "SSSSSS")))
