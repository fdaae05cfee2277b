"""Solar position from ``day_no``, ``frac`` and the site coordinates. Angles are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from noonarc.layout import NOON

DAYS_PER_YEAR = 365
DEGREES_PER_HOUR = 15
# Constants for Cooper's (1969) declination formula and the annual variation in extraterrestrial irradiance.
AXIAL_TILT, DAYS_AFTER_EQUINOX = 23.45, 284
ECCENTRICITY_AMPLITUDE = 0.033


def hour_angle() -> Column:
    """Return the solar hour angle, measured westward from the local meridian."""
    return (
        360 * (F.col("frac") - NOON)
        + F.col("longitude")
        - DEGREES_PER_HOUR * F.col("utc_offset")
    )


def is_morning() -> Column:
    """Check whether the sun is east of the local meridian."""
    return F.pmod(hour_angle(), 360) > 180


def air_mass() -> Column:
    """Return the relative air mass for a plane-parallel atmosphere. The value is negative at night."""
    declination = F.radians(AXIAL_TILT * F.sin(_day_angle(DAYS_AFTER_EQUINOX)))
    latitude = F.radians("latitude")
    hour_angle_rad = F.radians(hour_angle())
    cos_zenith = F.sin(latitude) * F.sin(declination) + F.cos(latitude) * F.cos(
        declination
    ) * F.cos(hour_angle_rad)
    return F.try_divide(F.lit(1.0), cos_zenith)


def eccentricity_correction() -> Column:
    """Return extraterrestrial irradiance relative to its value at the mean Earth-Sun distance."""
    return 1 + ECCENTRICITY_AMPLITUDE * F.cos(_day_angle(0))


def _day_angle(offset_days: int) -> Column:
    return F.radians(
        360 * (offset_days + F.col("day_no").cast("double")) / DAYS_PER_YEAR
    )
