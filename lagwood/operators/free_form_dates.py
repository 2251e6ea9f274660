"""Parse free-form date strings by inferring their format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagwood.functions.shaping import evaluate_once
from lagwood.operators.groups import Groups
from lagwood.workspace import materialize

# English month names. Any prefix of at least three letters matches.
MONTHS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
# Two-digit years below this are in the 21st century, the others in the 20th.
_CENTURY_PIVOT = 69

_WEEKDAY_PATTERN = r"\A(mon|tue|wed|thu|fri|sat|sun)[a-z]*\.?,? +"
_ORDINAL_SUFFIX_PATTERN = r"(?<=\d)(st|nd|rd|th)( of)?\b"
# Capture groups: hour, minute, second, am/pm, and the UTC offset's sign, hours and minutes.
_TIME_PATTERN = (
    r"(?:(?<=\d)t|,? (?:at )?)(\d\d?):(\d\d)(?::([0-5]\d(?:\.\d{1,6})?)(?:(?<=\.\d{6})\d+)?)?"
    r" ?([ap]m)? ?(?:z|utc|gmt)?(?:([+-])([01]\d):?([0-5]\d)?)?\z"
)
_TOKEN_SEPARATOR_PATTERN = r"[-/., ]+|(?<=\d)(?=[a-z])|(?<=[a-z])(?=\d)"
_YEAR_PATTERN = r"(\d\d){1,2}"

# Each format's regex over space-separated tokens, and the token indices of year, month and day.
_DATE_FORMATS = {
    "year_month_day": (r"\d{4} (\d\d?|[a-z]{3,}) \d\d?", (0, 1, 2)),
    "day_name_year": (rf"\d\d? [a-z]{{3,}} {_YEAR_PATTERN}", (2, 1, 0)),
    "name_day_year": (rf"[a-z]{{3,}} \d\d? {_YEAR_PATTERN}", (2, 0, 1)),
    "day_month_year": (rf"\d\d? \d\d? {_YEAR_PATTERN}", (2, 1, 0)),
    "month_day_year": (rf"\d\d? \d\d? {_YEAR_PATTERN}", (2, 0, 1)),
}


def parse_free_form(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Add the parsed ``ts``, its detected ``layout``, and whether that layout was ``guessed``.

    The day/month order of dates like 03/04/2020 is inferred once per group, by majority vote of
    its unambiguous dates. On a tie, dots imply day first and any other separator month first.
    Times with a zone offset are converted to UTC.
    """
    first, second = (
        F.get(F.split("_words", " "), index).try_cast("int") for index in (0, 1)
    )
    order_unknown = F.col("_shape") == "day_month_year"
    vote = F.when(
        order_unknown, (first > 12).cast("int") - (second > 12).cast("int")
    ).otherwise(0)
    with_votes = (
        Groups.of(materialize(_tokenize_dates(df, column)), keys)
        .with_totals(_votes=F.sum(vote))
        .rows
    )

    votes = F.col("_votes")
    is_parsed = F.col("ts").isNotNull()
    day_first = F.when(votes == 0, F.col("_dotted")).otherwise(votes > 0)
    layout = F.when(order_unknown & ~day_first, "month_day_year").otherwise(
        F.col("_shape")
    )
    return (
        with_votes.withColumn("layout", layout)
        .withColumn(
            "_date",
            evaluate_once(_extract_date_parts(F.col("_words"), F.col("layout"))),
        )
        .withColumn("ts", _date_parts_to_timestamp(F.col("_date")) + F.col("_time"))
        .select(
            *df.columns,
            "ts",
            F.when(is_parsed, F.col("layout")).alias("layout"),
            (is_parsed & order_unknown & (votes == 0) & (first != second)).alias(
                "guessed"
            ),
        )
    )


def _tokenize_dates(df: DataFrame, column: str) -> DataFrame:
    """Add the date's tokens (``_words``), format (``_shape``), ``_dotted`` flag and ``_time``."""
    normalized = F.regexp_replace(
        F.lower(F.trim(column)), f"{_WEEKDAY_PATTERN}|{_ORDINAL_SUFFIX_PATTERN}", ""
    )
    # The text is already lowercase, so an uppercase letter is a safe delimiter.
    datetime_parts = F.split(
        F.regexp_replace(normalized, _TIME_PATTERN, "Q$1Q$2Q$3Q$4Q$5Q$6Q$7"), "Q"
    )
    date = F.col("_pieces")[0]
    delimited = F.regexp_replace(date, r"\A(\d{4})(\d\d)(\d\d)\z", "$1 $2 $3")
    return (
        df.withColumn("_pieces", evaluate_once(datetime_parts))
        .withColumn(
            "_words",
            evaluate_once(
                F.trim(F.regexp_replace(delimited, _TOKEN_SEPARATOR_PATTERN, " "))
            ),
        )
        .select(
            *df.columns,
            "_words",
            _detect_format(F.col("_words")).alias("_shape"),
            date.contains(".").alias("_dotted"),
            _time_of_day(F.col("_pieces")).alias("_time"),
        )
    )


def _detect_format(tokens: Column) -> Column:
    matches = (
        F.when(tokens.rlike(rf"\A{pattern}\z"), name)
        for name, (pattern, _) in _DATE_FORMATS.items()
    )
    return F.coalesce(*matches)


def _extract_date_parts(tokens: Column, layout: Column) -> Column:
    cases = (
        F.when(layout == name, F.lit(list(indices)))
        for name, (_, indices) in _DATE_FORMATS.items()
    )
    positions = F.coalesce(*cases)
    return F.array(
        *(F.get(F.split(tokens, " "), positions[index]) for index in range(3))
    )


def _date_parts_to_timestamp(date_parts: Column) -> Column:
    year, month, day = (date_parts[index] for index in range(3))
    year_num, zero = year.try_cast("int"), F.lit(0)
    century = (
        F.when(F.length(year) == 4, 0)
        .when(year_num < _CENTURY_PIVOT, 2000)
        .otherwise(1900)
    )
    name_matches = (
        F.when(F.lit(name).startswith(month), num)
        for num, name in enumerate(MONTHS, start=1)
    )
    month_num = F.when(F.length(month) <= 2, month.try_cast("int")).otherwise(
        F.coalesce(*name_matches)
    )
    full_year = F.nullif(year_num + century, zero)
    return F.try_make_timestamp_ntz(
        full_year, month_num, day.try_cast("int"), zero, zero, zero
    )


def _time_of_day(parts: Column) -> Column:
    """Return the interval since midnight minus any UTC offset, or null for an invalid time."""

    def parse_number(index: int, dtype: str = "int") -> Column:
        return F.concat(F.lit("0"), F.get(parts, index)).cast(dtype)

    raw_hour = parse_number(1)
    minute = parse_number(2)
    am_pm = F.get(parts, 4)
    pm_offset = F.when(am_pm == "pm", 12).otherwise(0)
    hour = F.when(am_pm == "", raw_hour).when(
        raw_hour.between(1, 12), raw_hour % 12 + pm_offset
    )
    utc_offset = F.when(F.get(parts, 5) == "-", -1).otherwise(1) * (
        60 * parse_number(6) + parse_number(7)
    )
    elapsed = F.make_dt_interval(
        F.lit(0), hour, minute - utc_offset, parse_number(3, "decimal(8, 6)")
    )
    is_date_only = F.size(parts) == 1
    return F.when(is_date_only, F.make_dt_interval()).when(
        (hour < 24) & (minute < 60), elapsed
    )
