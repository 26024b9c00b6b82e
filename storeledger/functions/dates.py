"""Calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(date: Column) -> Column:
    """Integer yyyymmdd of a date; NULL stays NULL."""
    return (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast("int")


def month_start(date: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(date, "month")


def weekday_name(date: Column) -> Column:
    """English three-letter weekday name with a capital first letter (Mon..Sun)."""
    return F.date_format(date, "E")


def weekday_number(date: Column) -> Column:
    """1 for Monday through 7 for Sunday."""
    return (F.weekday(date) + 1).cast("int")


def parse_date_text(text: Column) -> Column:
    """Date from text written ``yyyy-mm-dd`` or ``M/d/yyyy``; anything else, or an impossible day, is NULL."""
    iso = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
    us = F.when(text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(text, "M/d/yyyy"))
    return F.coalesce(iso, us)
