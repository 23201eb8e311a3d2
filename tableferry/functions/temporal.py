"""Date and time expressions. Source values arrive as strings because the source allows invalid dates."""

from __future__ import annotations

from tableferry.functions.sql import first_matching_label, is_in, matches

# The source's two sentinel values for a missing date, and their target equivalent.
ZERO_DATES = ("0000-00-00", "0000-00-00 00:00:00")
MINUS_INFINITY = "-INFINITY"

SECONDS_PER_DAY = 86400

# Validate Gregorian dates with a regex: a failed cast costs an exception per value, while a mismatch is cheap.
_DAY_OF_ANY_YEAR = (
    r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])"
    r"|(?:0[13-9]|1[0-2])-(?:29|30)"
    r"|(?:0[13578]|1[02])-31"
)
_MULTIPLE_OF_FOUR = r"(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR = rf"\d\d{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00"
_FRACTION = r"(?:\.\d{1,6})?"
_CLOCK = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_DATE = rf"(?:(?!0000)\d{{4}}-(?:{_DAY_OF_ANY_YEAR})|(?:{_LEAP_YEAR})-02-29)"
_DATE_FORMAT_PATTERN = rf"\d{{4}}-\d\d-\d\d(?: \d\d:\d\d:\d\d{_FRACTION})?"
_SOURCE_TIME_PATTERN = r"-?(?:[0-7]?\d\d|8[0-2]\d|83[0-8]):[0-5]\d:[0-5]\d"


def zero_date_flag_name(column_name: str) -> str:
    """Return the name of the flag column that distinguishes zero dates from null, as Spark has no infinite dates."""
    return f"{column_name}_zero"


def is_zero_date(text: str) -> str:
    """Check whether the text is one of the source's zero dates; false for null."""
    return f"coalesce({is_in(text, ZERO_DATES)}, false)"


def is_date(text: str) -> str:
    """Check whether the text is a valid ``YYYY-MM-DD`` date in year 1 or later."""
    return matches(text, _DATE)


def is_timestamp(text: str) -> str:
    """Check whether the text is a valid ``YYYY-MM-DD HH:MM:SS`` timestamp with up to six fractional digits."""
    return matches(text, f"{_DATE} {_CLOCK}{_FRACTION}")


def is_time_of_day(text: str, fractions: bool = False) -> str:
    """Check whether the text is a valid time of day, up to and including ``24:00:00``."""
    return matches(
        text,
        (
            rf"{_CLOCK}{_FRACTION}|24:00:00(?:\.0{{1,6}})?"
            if fractions
            else f"{_CLOCK}|24:00:00"
        ),
    )


def classify_date(text: str) -> str:
    """Classify a date string as null, valid, zero, malformed, half_zero or impossible."""
    return first_matching_label(
        {
            "null": f"{text} IS NULL",
            "valid": matches(text, f"{_DATE}(?: {_CLOCK}{_FRACTION})?"),
            "zero": is_zero_date(text),
            "malformed": f"NOT {matches(text, _DATE_FORMAT_PATTERN)}",
            "half_zero": f"startswith({text}, '0000') OR contains({text}, '-00')",
        },
        otherwise="impossible",
    )


def source_time_to_seconds(text: str) -> str:
    """Convert a source TIME (-838:59:59 to 838:59:59) to seconds; null if it is malformed."""
    hours = f"abs(bigint(substring_index({text}, ':', 1)))"
    seconds = f"{hours} * 3600 + int(substring({text}, -5, 2)) * 60 + int(substring({text}, -2))"
    return f"if({matches(text, _SOURCE_TIME_PATTERN)}, if(startswith({text}, '-'), -1, 1) * ({seconds}), NULL)"


def classify_source_time(seconds: str) -> str:
    """Classify a :func:`source_time_to_seconds` result by the kind of target column that can store it."""
    return first_matching_label(
        {
            "malformed": f"{seconds} IS NULL",
            "time_of_day": f"{seconds} BETWEEN 0 AND {SECONDS_PER_DAY}",
        },
        otherwise="duration_only",
    )


def seconds_between(start: str, end: str) -> str:
    """Return the whole seconds between two ``TIMESTAMP_NTZ`` values, regardless of the session time zone."""
    return f"bigint({end} - {start})"


def start_of_hour(ts: str) -> str:
    """Truncate a ``TIMESTAMP_NTZ`` to the hour. ``date_trunc`` would convert it through the session time zone."""
    return f"make_timestamp_ntz(year({ts}), month({ts}), day({ts}), hour({ts}), 0, 0)"


def format_duration(seconds: str) -> str:
    """Format seconds as ``HH:MM:SS``; the hours may exceed two digits."""
    return f"format_string('%02d:%02d:%02d', {seconds} div 3600, {seconds} div 60 % 60, {seconds} % 60)"
