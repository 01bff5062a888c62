-- WGS84, and the scale of EPSG:6933 along the equator.
SELECT 6378137e0 AS a, 1 / 298.257223563e0 AS f, f * (2 - f) AS e2, cos(pi() / 6) / sqrt(1 - e2 / 4) AS k0
