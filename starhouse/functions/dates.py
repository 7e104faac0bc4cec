"""Date expressions that are independent of the session time zone and never raise on bad values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starhouse.functions.numbers import integer_divide

# Maximum number of days in each month, indexed by month number.
_MAX_DAYS_IN_MONTH = [0, 31, 29, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]


def has_eight_digits(number: Column) -> Column:
    """Return whether an integer is positive and has eight digits, as in yyyymmdd."""
    return number.between(10_000_000, 99_999_999)


def date_from_integer(date_int: Column) -> Column:
    """Convert a yyyymmdd integer to a date, or null if the date is invalid.

    Uses arithmetic because it runs three times per sales line. Casting to a string and parsing
    it would cost more than all other cleaning steps combined.
    """
    year = integer_divide(date_int, F.lit(10_000))
    month = integer_divide(date_int, F.lit(100)) % 100
    day = date_int % 100
    valid_for_month = has_eight_digits(date_int) & day.between(
        1, F.get(F.lit(_MAX_DAYS_IN_MONTH), month)
    )
    is_leap_year = F.dayofyear(F.make_date(year, F.lit(12), F.lit(31))) == 366
    valid_for_year = (date_int % 10_000 != 229) | is_leap_year
    return F.when(valid_for_month & valid_for_year, F.make_date(year, month, day))


def is_impossible_date(date_int: Column) -> Column:
    """Flag eight-digit integers that are not valid yyyymmdd dates, such as 20230230."""
    return has_eight_digits(date_int) & date_from_integer(date_int).isNull()


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def calendar_months_between(start_date: Column | str, end_date: Column | str) -> Column:
    """Return the difference in calendar months, ignoring days: 31 January to 1 February is 1."""
    return month_index(end_date) - month_index(start_date)


def age_in_years(birthdate: Column, as_of: Column) -> Column:
    """Return the age on ``as_of``. A 29 February birthday falls on 1 March in non-leap years."""

    def to_month_day(date_col: Column) -> Column:
        return F.month(date_col) * 100 + F.dayofmonth(date_col)

    is_before_birthday = to_month_day(as_of) < to_month_day(birthdate)
    return F.year(as_of) - F.year(birthdate) - is_before_birthday.cast("int")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp without time zone to the hour."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )
