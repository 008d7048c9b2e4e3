"""Brute-force geometry queries. Each property returns the expected rows of the same-named query."""

import struct

from tests.brute.geometry import (
    box_contains,
    geodesic_areas,
    geodesic_lengths,
    to_degrees,
)
from tests.brute.hierarchy import Hierarchy
from tests.brute.rows import where, words


def wkb(shape, byte_order="<"):
    def pack_header(geometry_type):
        return struct.pack(f"{byte_order}BI", byte_order == "<", geometry_type)

    def pack_with_count(parts):
        return struct.pack(f"{byte_order}I", len(parts)) + b"".join(parts)

    def pack_points(points):
        return pack_with_count(
            [struct.pack(f"{byte_order}2d", *point) for point in points]
        )

    if shape.points:
        return pack_header(1) + struct.pack(f"{byte_order}2d", *shape.points[0])
    if shape.lines:
        return pack_header(2) + pack_points(shape.lines[0])
    polygons = [
        pack_header(3) + pack_with_count([pack_points(ring) for ring in polygon])
        for polygon in shape.polygons
    ]
    return (
        polygons[0]
        if len(polygons) == 1
        else pack_header(6) + pack_with_count(polygons)
    )


class Shapes:
    def __init__(self, hierarchy):
        self.countries = hierarchy.countries
        self.areas = hierarchy.areas
        self.lines = hierarchy.lines
        self.points = hierarchy.points
        self.buildings = [row | {"layer": "building"} for row in hierarchy.footprints]

    @classmethod
    def of(cls, data_dir):
        return cls(Hierarchy.of(data_dir))

    @property
    def reproject_lines(self):
        return [
            row | {"vertex_index": index, "lon": lon, "lat": lat}
            for row in self.lines
            for index, (lon, lat) in enumerate(to_degrees(row["shape"].vertices))
        ]

    @property
    def planar_measures(self):
        columns = words(
            "plane_area plane_length centroid_x centroid_y min_x min_y max_x max_y"
        )
        return [
            row
            | dict(
                zip(
                    columns,
                    (
                        (shape := row["shape"]).area,
                        shape.length,
                        *shape.centroid,
                        *shape.box,
                    ),
                )
            )
            for row in self.areas + self.buildings + self.lines
        ]

    @property
    def geodesic_measures(self):
        areas = geodesic_areas([row["shape"] for row in self.areas])
        lengths = geodesic_lengths([row["shape"] for row in self.lines])
        return [
            row | {"length_m": 0.0, "area_m2": area}
            for row, area in zip(self.areas, areas)
        ] + [
            row | {"length_m": length, "area_m2": 0.0}
            for row, length in zip(self.lines, lengths)
        ]

    @property
    def surface_points(self):
        return [
            row | dict(zip("xy", row["shape"].surface_point()))
            for row in self.areas + self.buildings + self.lines
        ]

    @property
    def points_in_areas(self):
        return [
            {
                "country_code": country.code,
                "point_layer": point["layer"],
                "point_osm_id": point["osm_id"],
                "area_layer": area["layer"],
                "area_osm_id": area["osm_id"],
                "on_boundary": side == 0,
            }
            for country in self.countries
            for point in country.points
            for area in country.areas
            if box_contains(area["shape"].box, point["shape"].box)
            and (side := area["shape"].side(point["shape"].points[0])) >= 0
        ]

    @property
    def area_containment(self):
        result = []
        for country in self.countries:
            areas = where(country.areas, layer="admin")
            for inner in areas:
                covering_areas = sorted(
                    (outer["shape"].area, outer["osm_id"])
                    for outer in areas
                    if outer is not inner and outer["shape"].covers(inner["shape"])
                )
                result += [
                    {
                        "country_code": country.code,
                        "inner_osm_id": inner["osm_id"],
                        "outer_osm_id": outer_id,
                        "is_parent": index == 0,
                    }
                    for index, (_, outer_id) in enumerate(covering_areas)
                ]
        return result

    @property
    def export_geometry_wkb(self):
        sources = words("areas buildings lines points")
        return [
            row | {"source": source, "wkb_hex": wkb(row["shape"]).hex().upper()}
            for source in sources
            for row in getattr(self, source)
        ]
