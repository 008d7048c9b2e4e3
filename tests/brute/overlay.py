"""Union and even-odd fill in exact rational arithmetic, using pairwise intersection and trapezoidal decomposition."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

from tests.brute.geometry import (
    Shape,
    box_contains,
    bounding_box,
    boxes_near,
    chains,
    exact,
    to_degrees,
)

_EPSILON = Fraction(1, 10**40)


def _orientation(a, b, p):
    return (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])


def _length(a, b):
    return math.hypot(b[0] - a[0], b[1] - a[1])


def _segments(paths):
    return [(a, b) for path in paths for a, b in pairwise(map(exact, path)) if a != b]


def _encloses(segments, p):
    straddling = ((a, b) for a, b in segments if (a[1] > p[1]) != (b[1] > p[1]))
    return (
        sum((_orientation(a, b, p) > 0) == (b[1] > a[1]) for a, b in straddling) % 2
        == 1
    )


def node_segments(segments):
    """Split segments at their intersections and count the occurrences of each resulting edge."""
    nodes = [set(seg) for seg in segments]
    boxes = [tuple(map(float, bounding_box(seg))) for seg in segments]
    for i, j in combinations(range(len(segments)), 2):
        if boxes_near(boxes[i], boxes[j]):
            (a, b), (c, d) = segments[i], segments[j]
            det_a, det_b, points = (
                _orientation(c, d, a),
                _orientation(c, d, b),
                [a, b, c, d],
            )
            if det_a != det_b:
                points = [
                    tuple(
                        start + det_a / (det_a - det_b) * (end - start)
                        for start, end in zip(a, b)
                    )
                ]
            for p in points:
                if all(
                    _orientation(*seg, p) == 0
                    and box_contains(bounding_box(seg), p + p)
                    for seg in ((a, b), (c, d))
                ):
                    nodes[i].add(p)
                    nodes[j].add(p)
    return Counter(edge for points in nodes for edge in pairwise(sorted(points)))


def measure_network(lines):
    edges = node_segments(_segments(lines))
    degrees = Counter(vertex for edge in edges for vertex in edge).values()
    return {
        "n_junctions": sum(degree > 2 for degree in degrees),
        "n_ends": sum(degree == 1 for degree in degrees),
        "plane_length": math.fsum(_length(*edge) for edge in edges),
        "shape": Shape(
            lines=[[tuple(map(float, vertex)) for vertex in edge] for edge in edges]
        ),
    }


def union(multipolygons, points=()):
    """Return the measures and surface point of the union of polygon lists, plus the input points outside it."""
    boundaries = [
        _segments(ring for polygon in polygons for ring in polygon)
        for polygons in multipolygons
    ]
    measures = _measure_area(
        node_segments([seg for segs in boundaries for seg in segs]),
        lambda p: any(_encloses(segs, p) for segs in boundaries),
    )
    exterior_points = sorted(
        point
        for point in set(points)
        if all(Shape(polygons).side(point) < 0 for polygons in multipolygons)
    )
    return measures | {
        "points": exterior_points,
        "spot": measures["spot"] or Shape(points=exterior_points).surface_point(),
    }


def measure_even_odd_area(lines):
    """Measure the area the lines enclose under the even-odd rule, and check whether they form disjoint simple rings."""
    segments = _segments(lines)
    edges = node_segments(segments)
    is_valid = {*edges.values()} == {1} and {
        *Counter(vertex for edge in edges for vertex in edge).values()
    } == {2}
    return _measure_area(edges, lambda p: _encloses(segments, p)) | {
        "is_sound": is_valid
    }


def dissolve_building(members):
    shapes = [member["shape"] for member in members]
    measures = union(
        [shape.polygons for shape in shapes if shape.polygons],
        Shape.together(shapes).points,
    )
    return (
        measures
        | {"n_loose_points": len(measures["points"])}
        | dict(zip(("lon", "lat"), to_degrees(measures["spot"])))
    )


def repaired(lines):
    null_measures = dict.fromkeys(("n_shells", "n_holes", "plane_area", "perimeter"))
    if not all(lines):
        return null_measures | {"status": "missing_member"}
    if any(
        degree % 2
        for degree in Counter(
            endpoint for line in lines for endpoint in (line[0], line[-1])
        ).values()
    ):
        return null_measures | {"status": "open_ring"}
    if not (measures := measure_even_odd_area(lines))["n_shells"]:
        return null_measures | {"status": "no_area"}
    return measures | {"status": "sound" if measures["is_sound"] else "repaired"}


def _measure_area(edges, is_inside):
    def offset_midpoint(a, b, offset):
        return (a[0] + b[0]) / 2 - offset * (b[1] - a[1]), (
            a[1] + b[1]
        ) / 2 + offset * (b[0] - a[0])

    def interpolate_y(edge, x):
        (x1, y1), (x2, y2) = edge
        return y1 + (x - x1) * (y2 - y1) / (x2 - x1)

    boundary = [
        edge
        for edge in edges
        if is_inside(offset_midpoint(*edge, _EPSILON))
        != is_inside(offset_midpoint(*edge, -_EPSILON))
    ]
    trapezoids = []
    for left, right in pairwise(sorted({x for edge in boundary for x, _ in edge})):
        active_edges = [
            edge for edge in boundary if edge[0][0] <= left and right <= edge[1][0]
        ]
        active_edges.sort(key=lambda edge: interpolate_y(edge, (left + right) / 2))
        for lower_edge, upper_edge in zip(active_edges[::2], active_edges[1::2]):
            sides = {
                x: (interpolate_y(lower_edge, x), interpolate_y(upper_edge, x))
                for x in (left, right)
            }
            vertical_edges = {
                (a, b)
                for a, b in boundary
                if a[0] == b[0] in sides
                and _intervals_overlap((a[1], b[1]), sides[a[0]])
            }
            area = (
                (right - left) * sum(top - bottom for bottom, top in sides.values()) / 2
            )
            trapezoids.append((sides, {lower_edge, upper_edge, *vertical_edges}, area))
    components = chains(
        trapezoids,
        lambda s, t: any(
            _intervals_overlap(s[0][x], t[0][x]) for x in s[0].keys() & t[0].keys()
        ),
    )
    components = [
        list({edge for _, edge_set, _ in component for edge in edge_set})
        for component in components
    ]
    candidates = [
        candidate
        for component in components
        for candidate in _scanline_intervals(component)
    ]
    return {
        "n_shells": len(components),
        "n_holes": sum(_count_faces(component) - 1 for component in components),
        "plane_area": float(sum(area for *_, area in trapezoids)),
        "perimeter": math.fsum(_length(*edge) for edge in boundary),
        "spot": min(
            (point for cost, point in candidates if cost - min(candidates)[0] <= 1e-6),
            default=None,
        ),
    }


def _intervals_overlap(a, b):
    return max(a[0], b[0]) < min(a[1], b[1])


def _count_faces(edges):
    """Count the bounded faces of a planar graph using Euler's formula."""
    return (
        len(edges)
        - len({vertex for edge in edges for vertex in edge})
        + len(chains(edges, lambda s, t: {*s} & {*t}))
    )


def _scanline_intervals(edges):
    neighbours = defaultdict(list)
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    ys = [
        vertex[1]
        for vertex, adjacent in neighbours.items()
        if len(adjacent) > 2 or _orientation(*adjacent, vertex)
    ]
    mid_y = (min(ys) + max(ys)) / 2
    scan_y = (max(y for y in ys if y <= mid_y) + min(y for y in ys if y > mid_y)) / 2
    crossing_edges = [(a, b) for a, b in edges if (a[1] > scan_y) != (b[1] > scan_y)]
    xs = sorted(
        a[0] + (scan_y - a[1]) * (b[0] - a[0]) / (b[1] - a[1])
        for a, b in crossing_edges
    )
    return [
        (left - right, (float(left + right) / 2, float(scan_y)))
        for left, right in zip(xs[::2], xs[1::2])
    ]
