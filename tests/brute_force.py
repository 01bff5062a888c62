"""Brute-force reference geometry, using different algorithms from the library. Points are ``(lon, lat)``."""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from fractions import Fraction

import numpy as np

SEMI_MAJOR = 6378137.0
E2 = (2 - 1 / 298.257223563) / 298.257223563


def great_circle_m(a: Sequence[float], b: Sequence[float]) -> float:
    (lon1, lat1), (lon2, lat2) = map(math.radians, a), map(math.radians, b)
    h = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6371000 * math.asin(min(1, math.sqrt(h)))


def _meridian_radius(lat):
    return SEMI_MAJOR * (1 - E2) / (1 - E2 * np.sin(lat) ** 2) ** 1.5


def buffer_ring(lat: float, lon: float, uncertainty: float) -> np.ndarray | None:
    """Compute a buffer's 64 vertices by integrating the geodesic equations. Return None if it reaches a pole."""
    radius = max(uncertainty, 100)
    lats_to_pole = np.linspace(math.radians(abs(lat)), math.pi / 2, 200)
    pole_clearance = np.trapezoid(_meridian_radius(lats_to_pole), lats_to_pole) - radius
    if pole_clearance <= 0:
        return None

    def derivatives(state):
        _, phi, azimuth = state
        dlon_ds = (
            np.sin(azimuth)
            * np.sqrt(1 - E2 * np.sin(phi) ** 2)
            / (SEMI_MAJOR * np.cos(phi))
        )
        return np.array(
            [dlon_ds, np.cos(azimuth) / _meridian_radius(phi), dlon_ds * np.sin(phi)]
        )

    state = np.radians([np.full(64, lon), np.full(64, lat), 90 + 5.625 * np.arange(64)])
    n_steps = math.ceil(200 * radius / pole_clearance)
    step = radius / n_steps
    for _ in range(n_steps):
        k1 = derivatives(state)
        k2 = derivatives(state + step / 2 * k1)
        k3 = derivatives(state + step / 2 * k2)
        state = state + step / 6 * (
            k1 + 2 * k2 + 2 * k3 + derivatives(state + step * k3)
        )
    return np.degrees(state[:2].T)


def antimeridian_copies(ring: np.ndarray | None) -> list[np.ndarray]:
    """Return the ring, plus a copy shifted by 360 degrees if it crosses the antimeridian."""
    shifted = [] if ring is None else [ring + (shift, 0) for shift in (-360, 0, 360)]
    return [
        copy for copy in shifted if copy[:, 0].min() <= 180 and copy[:, 0].max() >= -180
    ]


def ring_edges(rings: Iterable[Sequence]) -> np.ndarray:
    """Return one ``(x1, y1, x2, y2)`` row per edge. Rings may be open or closed."""
    return np.vstack(
        [
            np.hstack([ring, np.roll(ring, -1, axis=0)])
            for ring in map(np.asarray, rings)
        ]
    )


def strictly_inside(edges: np.ndarray, points: Sequence) -> np.ndarray:
    x1, y1, x2, y2 = edges.T
    x, y = np.asarray(points, float).reshape(-1, 2).T[:, :, None]
    side = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
    on_edge = (side == 0) & (np.minimum(x1, x2) <= x) & (x <= np.maximum(x1, x2))
    on_edge &= (np.minimum(y1, y2) <= y) & (y <= np.maximum(y1, y2))
    crossings = ((y1 > y) != (y2 > y)) & ((side > 0) == (y2 > y1))
    return (crossings.sum(1) % 2 == 1) & ~on_edge.any(1)


def ring_intersects(ring: np.ndarray, edges: np.ndarray) -> bool:
    """Return whether a ring intersects a polygon, assuming general position."""
    boundary = ring_edges([ring])
    if (
        strictly_inside(edges, ring[0]).any()
        or strictly_inside(boundary, edges[0, :2]).any()
    ):
        return True
    starts, ends = edges[:, :2], edges[:, 2:]
    candidates = edges[
        (
            (np.minimum(starts, ends) <= ring.max(0))
            & (np.maximum(starts, ends) >= ring.min(0))
        ).all(1)
    ]

    def straddles(lines, segments):
        x1, y1, x2, y2 = lines.T[:, :, None]
        side1, side2 = (
            (x2 - x1) * (segments[:, i + 1] - y1) - (y2 - y1) * (segments[:, i] - x1)
            for i in (0, 2)
        )
        return side1 * side2 <= 0

    return bool(
        (straddles(boundary, candidates) & straddles(candidates, boundary).T).any()
    )


def clip(ring: Sequence, clip_ring: Sequence) -> np.ndarray:
    """Clip a ring to a convex, counter-clockwise ``clip_ring`` using the Sutherland-Hodgman algorithm."""
    points = np.asarray(ring, float)
    for x1, y1, x2, y2 in ring_edges([clip_ring]):
        if not len(points):
            break
        side = (x2 - x1) * (points[:, 1] - y1) - (y2 - y1) * (points[:, 0] - x1)
        if (side >= 0).all():
            continue
        next_points = np.roll(points, -1, axis=0)
        next_side = np.roll(side, -1)
        crosses = (side >= 0) != (next_side >= 0)
        fraction = np.divide(
            side, side - next_side, out=np.zeros_like(side), where=crosses
        )
        candidates = np.stack(
            [points, points + (next_points - points) * fraction[:, None]], axis=1
        )
        points = candidates[np.stack([side >= 0, crosses], axis=1)]
    return points


def planar_area(ring: Sequence) -> float:
    if len(ring) < 3:
        return 0.0
    x1, y1, x2, y2 = ring_edges([np.asarray(ring, float) - ring[0]]).T
    return abs(float((x1 * y2 - x2 * y1).sum())) / 2


def _area_from_equator(lat):
    """Return the area between the equator and ``lat``, in square kilometres per radian of longitude."""
    sine, e = np.sin(np.radians(lat)), math.sqrt(E2)
    return (
        (SEMI_MAJOR / 1000) ** 2
        * (1 - E2)
        / 2
        * (sine / (1 - E2 * sine**2) + np.arctanh(e * sine) / e)
    )


def surface_km2(ring: Sequence) -> float:
    """Return the ellipsoidal area of a ring whose edges are linear in longitude and latitude."""
    if len(ring) < 3:
        return 0.0
    x1, y1, x2, y2 = ring_edges([ring]).T
    nodes, weights = np.polynomial.legendre.leggauss(16)
    mean_area = (
        _area_from_equator(y1[:, None] + (y2 - y1)[:, None] * (nodes + 1) / 2)
        @ weights
        / 2
    )
    return abs(float((np.radians(x2 - x1) * mean_area).sum()))


def intersection_area(
    rings: Sequence[Sequence], clip_ring: Sequence, area_func=planar_area
) -> float:
    shell_area, *hole_areas = (area_func(clip(ring, clip_ring)) for ring in rings)
    return shell_area - sum(hole_areas)


def gift_wrap_hull(points: Iterable[tuple]) -> list[tuple]:
    """Compute the convex hull by gift wrapping in exact arithmetic, counter-clockwise from the leftmost point."""
    exact_coords = {point: tuple(map(Fraction, point)) for point in points}
    hull = [min(exact_coords)]
    while True:
        (x, y), best = exact_coords[hull[-1]], hull[-1]
        for point, (px, py) in exact_coords.items():
            bx, by = exact_coords[best]
            cross = (bx - x) * (py - y) - (by - y) * (px - x)
            if cross < 0 or (
                cross == 0 and abs(px - x) + abs(py - y) > abs(bx - x) + abs(by - y)
            ):
                best = point
        if best == hull[0]:
            return hull
        hull.append(best)


def range_km2(points: Sequence[tuple]) -> float | None:
    if len(points) < 3:
        return None
    return round(
        planar_area(
            [
                (math.radians(lon), _area_from_equator(lat))
                for lon, lat in gift_wrap_hull(points)
            ]
        ),
        2,
    )


def converted_mean(variable: str, raw_values: Sequence[float]) -> float | None:
    """Return the mean of a variable's finite raw values, after unit conversion and rounding."""
    values = [
        value for value in raw_values if value is not None and math.isfinite(value)
    ]
    if not values:
        return None
    mean = math.fsum(values) / len(values)
    bio_number = variable.removeprefix("bio")
    if bio_number in "1 5 6 8 9 10 11".split():
        return round_half_even(mean * 0.1 - 273.15)
    return (
        round_half_even(mean * 0.1, 0)
        if bio_number in "12 13 14 16 17 18 19".split()
        else round_half_even(mean)
    )


def round_half_even(value: float, decimals: int = 2) -> float:
    return float(round(Fraction(f"{value:.6f}"), decimals))


def group_by_key(pairs: Iterable[tuple]) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            larger, smaller = sorted(
                (components[a], components[b]), key=len, reverse=True
            )
            larger |= smaller
            components |= dict.fromkeys(smaller, larger)
    return components


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, char_b in enumerate(b, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (char_a != char_b)
            )
    return row[-1]


class Layer:
    """Polygons keyed by id, for brute-force overlays."""

    def __init__(self, polygons: dict[int, list]):
        self.rings = {
            key: [np.array(ring, float) for ring in rings]
            for key, rings in polygons.items()
        }
        self.edges = {key: ring_edges(rings) for key, rings in self.rings.items()}
        self.ids = np.array(list(polygons))
        self.low, self.high = (
            np.array([bound_func(rings[0], 0) for rings in self.rings.values()])
            for bound_func in (np.min, np.max)
        )

    def met_by(self, ring: np.ndarray | None) -> list[int]:
        return sorted(
            {
                int(feature_id)
                for copy in antimeridian_copies(ring)
                for feature_id in self.ids[
                    ((self.low <= copy.max(0)) & (self.high >= copy.min(0))).all(1)
                ]
                if ring_intersects(copy, self.edges[feature_id])
            }
        )

    def share(self, feature_id: int, ring: np.ndarray) -> float:
        overlap_area = 0.0
        for copy in antimeridian_copies(ring[::-1]):
            (west, south), (east, north) = copy.min(0), copy.max(0)
            bbox = [(west, south), (east, south), (east, north), (west, north)]
            overlap_area += intersection_area(
                [clip(poly_ring, bbox) for poly_ring in self.rings[feature_id]], copy
            )
        return overlap_area / planar_area(ring)


class Raster:
    """Raster cells and their values, for brute-force zonal means."""

    def __init__(self, cells: list[dict], variables, cells_per_degree: int = 120):
        self.cells, self.variables = cells, variables
        indexes = np.array(
            [(cell["cell_col"] + 0.5, -cell["cell_row"] - 0.5) for cell in cells]
        )
        self.centres = indexes / cells_per_degree + (-180, 90)

    def over(self, ring: np.ndarray | None) -> tuple:
        inside = []
        for copy in antimeridian_copies(ring):
            candidates = np.flatnonzero(
                ((self.centres >= copy.min(0)) & (self.centres <= copy.max(0))).all(1)
            )
            inside += list(
                candidates[
                    strictly_inside(ring_edges([copy]), self.centres[candidates])
                ]
            )
        return len(inside), *(
            converted_mean(name, [self.cells[i][name] for i in inside])
            for name in self.variables
        )


def build_layer(features, layer_name):
    rings_by_id = {
        key: feature["rings"]
        for key, feature in features.items()
        if feature["layer"] == layer_name
    }
    return Layer(
        {
            key: [[(p["lon"], p["lat"]) for p in ring] for ring in rings]
            for key, rings in rings_by_id.items()
        }
    )
