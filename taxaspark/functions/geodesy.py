"""Geodesic distance and area calculations. Angles are in WGS84 degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    atanh,
    conv,
    cos,
    floor,
    greatest,
    lit,
    radians,
    sin,
    sqrt,
)

SPHERE_RADIUS_M = 6_371_000.0

# WGS84 ellipsoid parameters.
SEMI_MAJOR_M = 6_378_137.0
FLATTENING = 1 / 298.257223563
SEMI_MINOR_M = SEMI_MAJOR_M * (1 - FLATTENING)
ECCENTRICITY_SQUARED = FLATTENING * (2 - FLATTENING)

# Scale factor of EPSG:6933 along the equator; its standard parallel is at 30 degrees.
_EQUAL_AREA_SCALE = math.cos(math.radians(30)) / math.sqrt(1 - ECCENTRICITY_SQUARED / 4)


def is_valid_coordinate(lat: Column, lon: Column) -> Column:
    """Return whether latitude and longitude are within their valid ranges (inclusive). NaN is invalid."""
    return lat.between(-90, 90) & lon.between(-180, 180)


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Compute the great-circle distance in metres."""
    lat_term = F.pow(sin(radians(lat2 - lat1) / 2), 2)
    lon_term = (
        F.pow(sin(radians(lon2 - lon1) / 2), 2)
        * cos(radians(lat1))
        * cos(radians(lat2))
    )
    haversine = lat_term + lon_term
    return (
        2
        * SPHERE_RADIUS_M
        * atan2(sqrt(haversine), sqrt(greatest(1 - haversine, lit(0.0))))
    )


def sphere_xyz(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert to Earth-centred ``x``, ``y`` and ``z`` in metres, avoiding edge cases at the poles and antimeridian."""
    parallel_radius = SPHERE_RADIUS_M * cos(radians(lat))
    return {
        "x": parallel_radius * cos(radians(lon)),
        "y": parallel_radius * sin(radians(lon)),
        "z": SPHERE_RADIUS_M * sin(radians(lat)),
    }


def metres_to_pole(lat: Column) -> Column:
    """Compute the WGS84 meridian arc length from a latitude to the nearest pole, using Helmert's series."""
    n = FLATTENING / (2 - FLATTENING)
    colatitude = radians(90 - F.abs(lat))
    return (SEMI_MAJOR_M / (1 + n)) * (
        (1 + n**2 / 4 + n**4 / 64) * colatitude
        + 3 / 2 * (n - n**3 / 8) * sin(2 * colatitude)
        + 15 / 16 * (n**2 - n**4 / 4) * sin(4 * colatitude)
        + 35 / 48 * n**3 * sin(6 * colatitude)
    )


def equal_area_xy(lon: Column, lat: Column) -> tuple[Column, Column]:
    """Project to EPSG:6933 (ellipsoidal cylindrical equal-area) coordinates in metres, following Snyder (1987)."""
    eccentricity = math.sqrt(ECCENTRICITY_SQUARED)
    sin_lat = sin(radians(lat))
    authalic_q = (1 - ECCENTRICITY_SQUARED) * (
        sin_lat / (1 - ECCENTRICITY_SQUARED * sin_lat * sin_lat)
        + atanh(eccentricity * sin_lat) / eccentricity
    )
    return SEMI_MAJOR_M * _EQUAL_AREA_SCALE * radians(
        lon
    ), SEMI_MAJOR_M * authalic_q / (2 * _EQUAL_AREA_SCALE)


def km2_per_square_degree(lat: Column) -> Column:
    """Compute the ellipsoid's surface area per square degree at a latitude, in square kilometres."""
    area_at_equator = (math.radians(1) * SEMI_MINOR_M / 1000) ** 2
    return (
        area_at_equator
        * cos(radians(lat))
        / F.pow(1 - ECCENTRICITY_SQUARED * F.pow(sin(radians(lat)), 2), 2)
    )


def z_order(lat: Column, lon: Column) -> Column:
    """Compute the Z-order (Morton) code of a coordinate. Close codes usually correspond to nearby locations."""

    def spread_bits(degrees: Column) -> Column:
        # Parsing binary digits as base 4 inserts a zero between adjacent bits for interleaving.
        return conv(F.bin(floor((degrees + 180) * 2.0**21)), 4, 10).cast("long")

    return spread_bits(lat) * 2 + spread_bits(lon)
