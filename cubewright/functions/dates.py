"""Sale dates arrive as text in two layouts; these parse them without any time zone.

``long``: ``Wed May 21 00:00:00 EDT 2021`` (weekday, month, two-digit day, time,
zone letters, year).  ``iso``: ``2021-05-21``.  The calendar date is taken as
written; the zone is ignored and a wrong weekday does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# English month abbreviations, in calendar order.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
# English weekday abbreviations.
WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]

LONG_DATE = (
    r"^(" + "|".join(WEEKDAYS) + r") (" + "|".join(MONTHS) + r") ([0-9]{2}) "
    r"[0-9]{2}:[0-9]{2}:[0-9]{2} [A-Za-z]+ ([0-9]{4})$"
)
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

MICROS_PER_DAY = 86_400_000_000


def _long_day(text: Column) -> Column:
    # Once the layout is checked, the fields are: weekday, month, day, time, zone, year.
    parts = F.split(text, " ")
    return F.try_to_date(F.concat_ws("-", parts[5], parts[1], parts[2]), "yyyy-MMM-dd")


def sale_day(text: Column) -> Column:
    """Calendar date of a sale-date text in either layout, else null."""
    return (
        F.when(text.rlike(LONG_DATE), _long_day(text))
        .when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))
    )


def sale_date_format(text: Column, day: Column | None = None) -> Column:
    """'long', 'iso', 'null' or 'bad' (impossible calendar dates count as bad).

    ``day`` may pass an already computed :func:`sale_day` of the same text.
    """
    day = sale_day(text) if day is None else day
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(day.isNull(), F.lit("bad"))
        .when(text.rlike(ISO_DATE), F.lit("iso"))
        .otherwise(F.lit("long"))
    )


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def micros_since_day_start(ts: Column, day: Column) -> Column:
    """Microseconds from 00:00 UTC of ``day`` to the instant ``ts``."""
    return F.unix_micros(ts) - F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY)
