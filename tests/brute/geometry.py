"""Planar geometry on tuples, using exact rational arithmetic for geometric predicates."""

import math
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np

RADIUS = 6378137
FLATTENING = 1 / 298.257223563
E2 = FLATTENING * (2 - FLATTENING)


def plain(way):
    """Convert nested lists of {x, y} dicts to nested lists of tuples."""
    return (
        (way["x"], way["y"])
        if isinstance(way, dict)
        else way if isinstance(way, tuple) else [plain(part) for part in way]
    )


def to_mercator(lon, lat):
    return RADIUS * math.radians(lon), RADIUS * math.log(
        math.tan(math.pi / 4 + math.radians(lat) / 2)
    )


def to_degrees(way):
    if isinstance(way, list):
        return [to_degrees(part) for part in way]
    return math.degrees(way[0] / RADIUS), math.degrees(
        2 * math.atan(math.exp(way[1] / RADIUS)) - math.pi / 2
    )


def exact(point):
    return Fraction(point[0]), Fraction(point[1])


def turn(a, b, p):
    a, b, p = exact(a), exact(b), exact(p)
    return (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])


def bounding_box(points):
    xs, ys = zip(*points)
    return min(xs), min(ys), max(xs), max(ys)


def boxes_near(a, b, margin=0):
    return (
        a[0] - margin <= b[2]
        and b[0] - margin <= a[2]
        and a[1] - margin <= b[3]
        and b[1] - margin <= a[3]
    )


def box_contains(outer, inner):
    return (
        outer[0] <= inner[0]
        and outer[1] <= inner[1]
        and inner[2] <= outer[2]
        and inner[3] <= outer[3]
    )


def segments_intersect(s, t):
    return (
        boxes_near(bounding_box(s), bounding_box(t))
        and turn(*s, t[0]) * turn(*s, t[1]) <= 0
        and turn(*t, s[0]) * turn(*t, s[1]) <= 0
    )


def point_segment_distance(p, segment):
    (ax, ay), (bx, by) = segment
    dx = bx - ax
    dy = by - ay
    px = p[0] - ax
    py = p[1] - ay
    fraction = (
        min(1, max(0, (px * dx + py * dy) / (dx * dx + dy * dy))) if dx or dy else 0
    )
    return math.hypot(px - fraction * dx, py - fraction * dy)


class Shape:
    """A geometry made up of polygons, lines or points."""

    def __init__(self, polygons=(), lines=(), points=()):
        self.polygons = list(polygons)
        self.lines = list(lines)
        self.points = list(points)
        paths = [ring for polygon in self.polygons for ring in polygon] + self.lines
        self.vertices = [vertex for path in paths for vertex in path] + self.points
        self.segments = [pair for path in paths for pair in pairwise(path)] + [
            (point, point) for point in self.points
        ]
        self.box = bounding_box(self.vertices)

    @classmethod
    def together(cls, shapes):
        return cls(
            *(
                [part for shape in shapes for part in getattr(shape, kind)]
                for kind in ("polygons", "lines", "points")
            )
        )

    def in_degrees(self):
        return Shape(
            to_degrees(self.polygons), to_degrees(self.lines), to_degrees(self.points)
        )

    def side(self, p):
        """Return 1 if `p` is inside the polygons, 0 if it is on the boundary and -1 if it is outside."""
        if not self.polygons or not box_contains(self.box, p + p):
            return -1
        inside, y = False, float(p[1])
        for a, b in self.segments:
            if min(a[1], b[1]) <= y <= max(a[1], b[1]):
                orientation = turn(a, b, p)
                if orientation == 0 and box_contains(bounding_box((a, b)), p + p):
                    return 0
                inside ^= (a[1] > p[1]) != (b[1] > p[1]) and (orientation > 0) == (
                    b[1] > a[1]
                )
        return 1 if inside else -1

    def sides_along(self, segments):
        sides = set()
        for a, b in segments:
            splits = {Fraction(0), Fraction(1)}
            box = bounding_box((a, b))
            if not boxes_near(box, self.box):
                sides.add(-1)
                continue
            for edge, edge_box in zip(self.segments, self.segment_boxes):
                if (
                    boxes_near(box, edge_box)
                    and (cross_a := turn(*edge, a)) * (cross_b := turn(*edge, b)) < 0
                ):
                    splits.add(cross_a / (cross_a - cross_b))
            for low, high in pairwise(sorted(splits)):
                sides.add(
                    self.side(
                        tuple(
                            start + (low + high) / 2 * (end - start)
                            for start, end in zip(exact(a), exact(b))
                        )
                    )
                )
        return sides

    @cached_property
    def segment_boxes(self):
        return [bounding_box(segment) for segment in self.segments]

    def contains_line(self, line):
        return box_contains(self.box, line.box) and self.sides_along(line.segments) - {
            0
        } == {1}

    def covers(self, other):
        return (
            box_contains(self.box, other.box)
            and all(
                self.side(Shape([polygon]).surface_point()) == 1
                for polygon in other.polygons
            )
            and -1 not in self.sides_along(other.segments)
            and 1 not in other.sides_along(self.segments)
        )

    def distance(self, other):
        if boxes_near(self.box, other.box) and (
            any(segments_intersect(s, t) for s in self.segments for t in other.segments)
            or any(
                outer.side(vertex) == 1
                for outer, inner in ((self, other), (other, self))
                for vertex in inner.vertices
            )
        ):
            return 0.0
        return min(
            point_segment_distance(p, s)
            for source, target in ((self, other), (other, self))
            for p in source.vertices
            for s in target.segments
        )

    def within(self, other, max_distance):
        return (
            boxes_near(self.box, other.box, max_distance)
            and self.distance(other) <= max_distance
        )

    @cached_property
    def _moments(self):
        area = x = y = 0
        for polygon in self.polygons:
            for ring_index, ring in enumerate(polygon):
                terms = [
                    (a, b, a[0] * b[1] - b[0] * a[1])
                    for a, b in pairwise(map(exact, ring))
                ]
                sign = (1 if sum(term[2] for term in terms) > 0 else -1) * (
                    -1 if ring_index else 1
                )
                for a, b, cross in terms:
                    area = area + sign * cross / 2
                    x = x + sign * cross * (a[0] + b[0]) / 6
                    y = y + sign * cross * (a[1] + b[1]) / 6
        return area, x, y

    @cached_property
    def area(self):
        return float(self._moments[0])

    @property
    def length(self):
        return (
            math.fsum(math.dist(*segment) for segment in self.segments)
            if self.lines
            else 0.0
        )

    @cached_property
    def centroid(self):
        if self.polygons:
            return tuple(
                float(moment / self._moments[0]) for moment in self._moments[1:]
            )
        weights = [
            Fraction(math.dist(a, b)) if self.lines else 1 for a, b in self.segments
        ]
        return tuple(
            float(
                sum(
                    weight * (exact(a)[axis] + exact(b)[axis]) / 2
                    for weight, (a, b) in zip(weights, self.segments)
                )
                / sum(weights)
            )
            for axis in (0, 1)
        )

    def surface_point(self, tolerance=1e-6):
        candidates = []
        for polygon in self.polygons:
            ys = [y for ring in polygon for _, y in ring]
            mid_y = (min(ys) + max(ys)) / 2
            scan_y = (
                max(y for y in ys if y <= mid_y) + min(y for y in ys if y > mid_y)
            ) / 2
            crossed_edges = [
                (a, b)
                for ring in polygon
                for a, b in pairwise(ring)
                if (a[1] > scan_y) != (b[1] > scan_y)
            ]
            xs = sorted(
                a[0] + (scan_y - a[1]) * (b[0] - a[0]) / (b[1] - a[1])
                for a, b in crossed_edges
            )
            candidates += [
                (west - east, ((west + east) / 2, scan_y))
                for west, east in zip(xs[::2], xs[1::2])
            ]
        if not candidates:
            candidate_vertices = [
                vertex for line in self.lines for vertex in line[1:-1]
            ] or self.vertices
            candidates = [
                (math.dist(vertex, self.centroid), vertex)
                for vertex in candidate_vertices
            ]
        min_cost = min(candidates)[0]
        return min(point for cost, point in candidates if cost - min_cost <= tolerance)


def chains(items, is_adjacent):
    """Return the connected components of `items` under the symmetric predicate `is_adjacent`."""
    unvisited, components = list(items), []
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            mask = [is_adjacent(member, other) for other in unvisited]
            component += [other for other, adjacent in zip(unvisited, mask) if adjacent]
            unvisited = [
                other for other, adjacent in zip(unvisited, mask) if not adjacent
            ]
        components.append(component)
    return components


def hull_area(points):
    ring = []
    for sorted_points in (sorted(set(points)), sorted(set(points), reverse=True)):
        chain = []
        for point in sorted_points:
            while len(chain) > 1 and turn(chain[-2], chain[-1], point) <= 0:
                chain.pop()
            chain.append(point)
        ring += chain
    return Shape([[ring]]).area


def geohash(lon, lat, precision=7):
    ranges, code = [[-180.0, 180.0], [-90.0, 90.0]], 0
    for bit in range(5 * precision):
        bounds = ranges[bit % 2]
        value = (lon, lat)[bit % 2]
        in_upper_half = value >= sum(bounds) / 2
        bounds[not in_upper_half], code = sum(bounds) / 2, 2 * code + in_upper_half
    return "".join(
        "0123456789bcdefghjkmnpqrstuvwxyz"[code >> 5 * i & 31]
        for i in reversed(range(precision))
    )


def great_circle(a, b):
    hav_lat, hav_lon = (
        math.sin(math.radians(b[axis] - a[axis]) / 2) ** 2 for axis in ("lat", "lon")
    )
    return (
        2
        * 6371008.8
        * math.asin(
            min(
                1,
                math.sqrt(
                    hav_lat
                    + math.cos(math.radians(a["lat"]))
                    * math.cos(math.radians(b["lat"]))
                    * hav_lon
                ),
            )
        )
    )


def integrate_geodesics(segments, steps=16):
    """Compute each geodesic's length and area to the equator by integrating its differential equation."""
    (lon1, lat1), (lon2, lat2) = np.radians(
        np.array([to_degrees(list(segment)) for segment in segments])
    ).transpose(1, 2, 0)

    def compute_radii(lat):
        w = np.sqrt(1 - E2 * np.sin(lat) ** 2)
        return RADIUS * (1 - E2) / w**3, RADIUS / w * np.cos(lat)

    def compute_derivatives(state):
        lat = lat1 + state[1]
        azimuth = state[2]
        e = math.sqrt(E2)
        meridian_radius, parallel_radius = compute_radii(lat)
        zone_area = (
            RADIUS**2
            * (1 - E2)
            / 2
            * (
                np.sin(lat) / (1 - E2 * np.sin(lat) ** 2)
                + np.arctanh(e * np.sin(lat)) / e
            )
        )
        dlon_ds = np.sin(azimuth) / parallel_radius
        return np.array(
            [
                dlon_ds,
                np.cos(azimuth) / meridian_radius,
                dlon_ds * np.sin(lat),
                dlon_ds * zone_area,
            ]
        )

    estimate, state = np.zeros(len(segments), dtype=complex), np.zeros(
        (4, len(segments))
    )
    for _ in range(12):
        meridian_radius, parallel_radius = compute_radii(lat2)
        residual = (lat2 - lat1 - state[1]) * meridian_radius + 1j * (
            lon2 - lon1 - state[0]
        ) * parallel_radius
        estimate = estimate + residual * np.exp(1j * (np.angle(estimate) - state[2]))
        state, step = (
            np.array([0 * lon1, 0 * lon1, np.angle(estimate), 0 * lon1]),
            np.abs(estimate) / steps,
        )
        for _ in range(steps):
            k1 = compute_derivatives(state)
            k2 = compute_derivatives(state + step / 2 * k1)
            k3 = compute_derivatives(state + step / 2 * k2)
            state = state + step / 6 * (
                k1 + 2 * k2 + 2 * k3 + compute_derivatives(state + step * k3)
            )
    return np.abs(estimate), state[3]


def geodesic_lengths(shapes):
    lengths = iter(
        integrate_geodesics(
            [segment for shape in shapes for segment in shape.segments]
        )[0]
        if shapes
        else ()
    )
    return [math.fsum(next(lengths) for _ in shape.segments) for shape in shapes]


def geodesic_areas(shapes):
    areas = iter(
        integrate_geodesics(
            [segment for shape in shapes for segment in shape.segments]
        )[1]
        if shapes
        else ()
    )
    return [
        sum(
            (-1 if ring_index else 1) * abs(math.fsum(next(areas) for _ in ring[1:]))
            for polygon in shape.polygons
            for ring_index, ring in enumerate(polygon)
        )
        for shape in shapes
    ]
