"""Date and instant expressions.

Source dates arrive as text: plain ``yyyy-MM-dd`` dates, ISO 8601 instants with an offset, ``open``, or
garbage. Everything here is a native column expression, so malformed values become nulls instead of
failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def instant(text: Column) -> Column:
    """ISO 8601 text with an offset (or ``Z``) as a timestamp instant; null when unparseable."""
    return F.try_to_timestamp(text)


def exact_date(text: Column) -> Column:
    """The date when ``text`` is exactly a real calendar date ``yyyy-MM-dd``, else null."""
    return F.when(text.rlike(_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def leading_date(text: Column) -> Column:
    """The date written in the first 10 characters of ``text`` (date of an offset timestamp), else null."""
    return exact_date(F.substring(text, 1, 10))


def fails_date_test(text: Column) -> Column:
    """True when a non-null value holds no real ``yyyy-MM-dd`` date in its first 10 characters."""
    return text.isNotNull() & leading_date(text).isNull()


def day_text(day: Column) -> Column:
    """``yyyy MonthName d`` with the day right-aligned in two characters: ``2000 May  3``."""
    return F.concat(F.date_format(day, "yyyy MMMM "), F.lpad(F.dayofmonth(day).cast("string"), 2, " "))


def iso_date(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM-dd")


def describe_dates(start: Column, end: Column, start_key: Column | None = None,
                   end_key: Column | None = None) -> Column:
    """One catalog date struct from a start and an end date.

    ``start_key`` and ``end_key`` are what gets compared (dates by default, instants for accessions).
    A later end gives an inclusive range; an equal or earlier end gives a single date. Any null or
    invalid input gives a null description.
    """
    start_key = start if start_key is None else start_key
    end_key = end if end_key is None else end_key
    valid = start.isNotNull() & end.isNotNull() & start_key.isNotNull() & end_key.isNotNull()
    inclusive = end_key > start_key
    return F.struct(
        F.when(valid, F.when(inclusive, F.lit("inclusive")).otherwise(F.lit("single"))).alias("date_type"),
        F.when(valid, F.when(inclusive, F.concat(day_text(start), F.lit(" - "), day_text(end)))
               .otherwise(day_text(start))).alias("expression"),
        F.when(valid, iso_date(start)).alias("begin"),
        F.when(valid & inclusive, iso_date(end)).alias("end"),
        F.when(valid, F.lit("creation")).alias("label"),
    )


def describe_dates_of_texts(start_text: Column, end_text: Column) -> Column:
    """Describe plain ``yyyy-MM-dd`` texts (transfer metadata)."""
    return describe_dates(exact_date(start_text), exact_date(end_text))


def describe_dates_of_instants(start_text: Column, end_text: Column) -> Column:
    """Describe offset timestamps: compare the instants, print each from its own first 10 characters."""
    return describe_dates(leading_date(start_text), leading_date(end_text),
                          instant(start_text), instant(end_text))


def utc_iso(ts: Column, session_tz: str) -> Column:
    """A timestamp as ISO 8601 UTC text, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, session_tz), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
