"""Column expressions shared by the jobs.  All are built-in Spark expressions, so
they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Great-circle distances: mean Earth radius in metres and the international mile.
EARTH_RADIUS_M = 6371008.8
METRES_PER_MILE = 1609.344
EARTH_RADIUS_MILES = EARTH_RADIUS_M / METRES_PER_MILE


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c: str | Column) -> Column:
    """Empty text becomes NULL; any other text is kept as it is."""
    c = col_of(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def cut_text(c: str | Column, width: int) -> Column:
    """Text cut to at most ``width`` characters (empty text becomes NULL)."""
    return F.substring(empty_to_null(c), 1, width)


def trunc_decimal(c: str | Column, digits: int = 10) -> Column:
    """Text read as a decimal number, truncated toward zero, as ``decimal(digits, 0)``.

    Surrounding blanks are ignored.  Text that is not a number, or whose whole part has
    more than ``digits`` digits, gives NULL.  A plain cast would round half up instead
    of truncating, so the whole part is taken explicitly.
    """
    d = F.trim(col_of(c)).try_cast("decimal(38,18)")
    whole = F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d))
    return whole.try_cast(f"decimal({digits},0)")


def float_value(c: str | Column) -> Column:
    """Text read as a decimal number and stored as float; NULL when not a number.  Type
    suffixes, hexadecimal and names such as ``NaN``, which a cast accepts, are no numbers."""
    c = F.trim(col_of(c))
    return F.when(c.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"), c.try_cast("float"))


def strict_date(c: str | Column, pattern: str) -> Column:
    """Text parsed as a date only when it has exactly the pattern's shape and names a
    real calendar date; otherwise NULL.  Supported shapes: ``MMddyyyy`` and
    ``yyyy-MM-dd``."""
    shapes = {"MMddyyyy": r"^[0-9]{8}$", "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"}
    c = col_of(c)
    return F.when(c.rlike(shapes[pattern]), F.try_to_date(c, pattern))


def month_key(date: str | Column) -> Column:
    """Calendar month of a date as ``yyyyMM`` text (NULL for a NULL date)."""
    return F.date_format(col_of(date), "yyyyMM")


def zip5(c: str | Column) -> Column:
    """First five characters of a ZIP text when they are five ASCII digits, else NULL.
    ``'12345-6789'`` gives ``'12345'``."""
    head = F.substring(col_of(c), 1, 5)
    return F.when(head.rlike(r"^[0-9]{5}$"), head)


def zip_as_int(c: str | Column) -> Column:
    """A five-digit ZIP prefix as an integer, for joining to numeric ZIP columns."""
    return zip5(c).cast("int")


def make_point(lon: str | Column, lat: str | Column) -> Column:
    """A point ``struct<lon, lat>``; NULL when either coordinate is NULL."""
    lon, lat = col_of(lon), col_of(lat)
    return F.when(lon.isNotNull() & lat.isNotNull(), F.struct(lon.alias("lon"), lat.alias("lat")))


def haversine_miles(lon1, lat1, lon2, lat2) -> Column:
    """Great-circle distance in miles on a sphere of radius 6,371,008.8 m.
    Longitude differences wrap correctly across the 180th meridian."""
    lon1, lat1, lon2, lat2 = (col_of(x) for x in (lon1, lat1, lon2, lat2))
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.least(F.lit(1.0), F.greatest(F.lit(0.0), a))
    return F.lit(2.0 * EARTH_RADIUS_MILES) * F.asin(F.sqrt(a))


def truncating_divide(a: str | Column, b: str | Column) -> Column:
    """Whole-number division truncated toward zero, as bigint; NULL when ``b`` is 0 or
    either side is NULL."""
    a, b = col_of(a), col_of(b)
    return F.when(b != 0, F.call_function("div", a.cast("bigint"), b.cast("bigint")))
