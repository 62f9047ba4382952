"""Feed clock parsing and calendar expressions (all JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridetime.schemas import WEEKDAYS

# A feed time such as 2025-03-01T07:30:00+08:00 (local wall clock, UTC+8).
FEED_TIME_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:[0-5]\d\+08:00\z"

_DIGITS_FULL = "０１２３４５６７８９"
_DIGITS_ASCII = "0123456789"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def feed_wall_clock(c) -> Column:
    """Parse a feed time to its wall clock (offset dropped, no zone shift).

    Null unless the text has the exact feed layout and names a real date and
    time; never raises, so junk such as ``"2"`` becomes null.
    """
    s = _col(c)

    def part(start: int, length: int) -> Column:
        return F.substring(s, start, length).cast("int")

    return F.when(
        s.rlike(FEED_TIME_REGEX),
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)),
    )


def epoch_seconds(c) -> Column:
    """Whole seconds since 1970-01-01 of a TIMESTAMP_NTZ wall clock."""
    return F.expr(f"timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {_sql(c)})")


def _sql(c) -> str:
    if isinstance(c, str):
        return f"`{c}`"
    raise TypeError("pass a column name")


def minutes_from_midnight(c) -> Column:
    """60 * hour + minute, seconds dropped."""
    t = _col(c)
    return (F.hour(t) * 60 + F.minute(t)).cast("int")


def weekday_name(c) -> Column:
    """English three-letter weekday (Mon..Sun)."""
    return F.date_format(_col(c), "E")


def weekday_code(c) -> Column:
    """0 for Monday .. 6 for Sunday."""
    return F.weekday(_col(c))


def weekday_code_of_name(c) -> Column:
    """Code of a three-letter weekday name; null for anything else."""
    names = F.array(*[F.lit(d) for d in WEEKDAYS])
    return F.when(_col(c).isin(WEEKDAYS), F.array_position(names, _col(c)) - 1).cast("int")


def seconds_of_day(c) -> Column:
    t = _col(c)
    return F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def rush_band(c, morning=("07:30:00", "09:30:00"), evening=("16:30:00", "20:00:00")) -> Column:
    """'morning_rush' / 'evening_rush' by time of day, inclusive bounds, else 'not_rush'."""
    def secs(hms: str) -> int:
        h, m, s = (int(x) for x in hms.split(":"))
        return h * 3600 + m * 60 + s

    sod = seconds_of_day(c)
    return (
        F.when(sod.between(secs(morning[0]), secs(morning[1])), F.lit("morning_rush"))
        .when(sod.between(secs(evening[0]), secs(evening[1])), F.lit("evening_rush"))
        .otherwise(F.lit("not_rush"))
    )


def ascii_digits(c) -> Column:
    """Map full-width digits to ASCII digits."""
    return F.translate(_col(c), _DIGITS_FULL, _DIGITS_ASCII)


def strip_space(c) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def parse_loose_int(c) -> Column:
    """Integer from text with optional surrounding space and sign; full-width digits count."""
    s = ascii_digits(strip_space(c))
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("int"))
