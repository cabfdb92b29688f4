"""Scalar column functions: ``Column -> Column`` building blocks kept inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Great-circle constants: mean Earth radius in km and the orchestra's hall (latitude, longitude).
EARTH_RADIUS_KM = 6371.0
ORCHESTRA_LAT = 37.7749
ORCHESTRA_LON = -122.4194


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def postal_prefix(code: Column | str) -> Column:
    """Postal code up to, not including, its first '-'; a code without '-' is kept whole.

    Nothing is trimmed, padded or validated, and null stays null.
    """
    return F.substring_index(_col(code), "-", 1)


def season_prefix(season: Column | str) -> Column:
    """Text of a season label before its first '-': '2013-2014' and '2013-14' both give '2013'."""
    return F.substring_index(_col(season), "-", 1)


def season_year(season: Column | str) -> Column:
    """First year of a season label as an int, or null when the label is null or its part before
    the first '-' is not a whole number."""
    head = season_prefix(season)
    return F.when(head.rlike("^[0-9]+\\z"), head.try_cast("int"))


def usable_season(season: Column | str) -> Column:
    """True when ``season_year`` can read the label."""
    return season_year(season).isNotNull()


def well_formed_season(season: Column | str) -> Column:
    """True for exactly 'YYYY-YYYY' with the second year one more than the first."""
    s = _col(season)
    shaped = s.rlike("^[0-9]{4}-[0-9]{4}\\z")
    first = F.substring(s, 1, 4).try_cast("int")
    second = F.substring(s, 6, 4).try_cast("int")
    return F.coalesce(shaped & (second == first + 1), F.lit(False))


def recode_yes_no(flag: Column | str) -> Column:
    """1 for exactly 'yes', 0 for exactly 'no', null for anything else."""
    f = _col(flag)
    return F.when(f == "yes", 1).when(f == "no", 0).cast("int")


def haversine_km(lat: Column | str, lon: Column | str, origin_lat: float = ORCHESTRA_LAT,
                 origin_lon: float = ORCHESTRA_LON, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km from a fixed origin to (lat, lon) in degrees.

    Null when either coordinate is null. The haversine term is clamped to [0, 1] so rounding near
    the antipode cannot take the square root of a negative number.
    """
    la, lo = _col(lat), _col(lon)
    d_lat = F.radians(la - F.lit(origin_lat))
    d_lon = F.radians(lo - F.lit(origin_lon))
    a = (F.sin(d_lat / 2) ** 2
         + F.cos(F.radians(F.lit(origin_lat))) * F.cos(F.radians(la)) * F.sin(d_lon / 2) ** 2)
    a = F.when(a > 1.0, F.lit(1.0)).when(a < 0.0, F.lit(0.0)).otherwise(a)
    return F.lit(2.0 * radius_km) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def positive_flag(c: Column | str) -> Column:
    """1 when the value is above 0, else 0; null counts as 0."""
    return F.when(_col(c) > 0, 1).otherwise(0).cast("int")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double, null when the denominator is 0 or null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
