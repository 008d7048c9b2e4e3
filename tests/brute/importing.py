"""Brute-force reference for the OSM import. Each property returns the rows of the corresponding query."""

from collections import Counter
from functools import cached_property

from tests.brute.geometry import Shape, to_mercator
from tests.brute.rows import as_integer, group_rows, table, words

RAILWAYS = words(
    "rail tram light_rail subway narrow_gauge preserved funicular monorail disused"
)
MAIN_ROADS = words("motorway trunk primary secondary tertiary")
OTHER_ROADS = words("""
    road path track service footway bridleway cycleway steps pedestrian living_street unclassified residential
    raceway construction proposed unknown
""")
LINE_VALUES = {
    "waterway": ("river", "canal"),
    "man_made": ("pier", "groyne"),
    "railway": RAILWAYS,
    "highway": MAIN_ROADS + tuple(f"{road}_link" for road in MAIN_ROADS) + OTHER_ROADS,
}


def matches_import_filter(kind, tags):
    is_way_or_area = kind == "way" or (
        kind == "relation" and tags.get("type") in ("multipolygon", "boundary")
    )
    return (
        (kind == "relation" and tags.get("type") in ("associatedStreet", "street"))
        or "place" in tags
        or tags.get("boundary") == "postal_code"
        or (kind == "node" and "addr:housenumber" in tags)
        or (
            kind == "way"
            and (
                "highway" in tags
                or tags.get("man_made") in ("pier", "groyne")
                or tags.get("railway") in RAILWAYS
            )
        )
        or (
            is_way_or_area
            and (
                "building" in tags
                or tags.get("boundary") == "administrative"
                or tags.get("waterway") in words("river canal stream drain")
            )
        )
        or (
            (is_way_or_area or kind == "node")
            and tags.get("natural")
            in words("peak volcano spring cape bay water island wood wetland glacier")
        )
    )


def remaining(tags):
    drop_keys = words("source fixme FIXME note todo created_by")
    drop_prefixes = words("source: tiger: gnis: nhd: is_in:")
    return {
        key: value
        for key, value in tags.items()
        if key not in drop_keys and not key.startswith(drop_prefixes)
    }


def tag_list(tags):
    return sorted(f"{key}={value}" for key, value in tags.items())


def address(tags):
    return {
        f"addr_{field}": tags.get(f"addr:{field}")
        for field in words("street postcode city unit")
    }


def stitch(lines):
    rings = [line for line in lines if line[0] == line[-1]]
    open_lines = [line for line in lines if line[0] != line[-1]]
    if set(
        Counter(
            endpoint for line in open_lines for endpoint in (line[0], line[-1])
        ).values()
    ) - {2}:
        return None
    while open_lines:
        ring = open_lines.pop(0)
        while ring[0] != ring[-1]:
            line = open_lines.pop(
                next(
                    idx
                    for idx, line in enumerate(open_lines)
                    if ring[-1] in (line[0], line[-1])
                )
            )
            ring = ring + (line if line[0] == ring[-1] else line[::-1])[1:]
        rings.append(ring)
    if any(len(ring) < 4 for ring in rings):
        return None
    shapes = [Shape([[ring]]) for ring in rings]
    ancestors = [
        [other for other in shapes if other is not shape and other.covers(shape)]
        for shape in shapes
    ]
    return [
        [
            ring,
            *(
                hole
                for hole, hole_ancestors in zip(rings, ancestors)
                if shape in hole_ancestors
                and len(hole_ancestors) == len(ring_ancestors) + 1
            ),
        ]
        for ring, shape, ring_ancestors in zip(rings, shapes, ancestors)
        if len(ring_ancestors) % 2 == 0
    ]


class Import:
    def __init__(self, elements):
        """`elements` maps (country code, kind, id) to the element's row."""
        self.elements = elements

    @classmethod
    def of(cls, data_dir):
        kinds = words("node way relation")
        return cls(
            {
                (row["country_code"], kind, row[f"{kind}_id"]): row
                for kind in kinds
                for row in table(data_dir, f"map_{kind}s")
            }
        )

    def of_kind(self, target_kind):
        return [
            row for (_, kind, _), row in self.elements.items() if kind == target_kind
        ]

    @cached_property
    def kept(self):
        match_flags = {
            key: True
            for key, row in self.elements.items()
            if matches_import_filter(key[1], row["tags"])
        }
        pending_keys = list(match_flags)
        while pending_keys:
            row = self.elements[pending_keys.pop()]
            for child in [("node", ref) for ref in row.get("refs", ())] + [
                (m["kind"], m["ref_id"]) for m in row.get("members", ())
            ]:
                if (
                    key := (row["country_code"], *child)
                ) in self.elements and key not in match_flags:
                    match_flags[key] = False
                    pending_keys.append(key)
        return match_flags

    @property
    def filter_elements(self):
        return [
            dict(zip(words("country_code kind element_id matched"), (*key, matched)))
            for key, matched in self.kept.items()
        ]

    @property
    def reject_tags(self):
        return [
            {
                "country_code": country_code,
                "kind": kind,
                "element_id": element_id,
                "tag_list": tag_list(retained_tags := remaining(row["tags"])),
                "n_dropped": len(row["tags"]) - len(retained_tags),
            }
            for (country_code, kind, element_id), row in self.elements.items()
            if row["tags"]
        ]

    @property
    def listing(self):
        return [
            {
                "country_code": country_code,
                "kind": kind,
                "element_id": element_id,
                "tag_list": tag_list(row["tags"]),
                **{
                    axis: round(row[axis], 7) if kind == "node" else None
                    for axis in ("lon", "lat")
                },
                "children": [str(ref) for ref in row.get("refs", ())]
                + [
                    "{kind}:{ref_id}:{member_role}".format(**m)
                    for m in row.get("members", ())
                ],
            }
            for (country_code, kind, element_id), row in self.elements.items()
        ]

    @cached_property
    def assemble_lines(self):
        results = []
        for row in self.of_kind("way"):
            nodes = [
                self.elements.get((row["country_code"], "node", ref))
                for ref in row["refs"]
            ]
            points = (
                [to_mercator(node["lon"], node["lat"]) for node in nodes]
                if all(nodes)
                else []
            )
            line = [
                point
                for point, prev_point in zip(points, [None, *points])
                if point != prev_point
            ]
            if len(line) > 1:
                results.append(
                    row
                    | dict(
                        zip(words("start_x start_y end_x end_y"), line[0] + line[-1])
                    )
                    | {
                        "osm_id": row["way_id"],
                        "way": line,
                        "n_points": len(line),
                        "closed": line[0] == line[-1],
                        "plane_length": Shape(lines=[line]).length,
                    }
                )
        return results

    @cached_property
    def assemble_polygons(self):
        lines_by_key = {
            (row["country_code"], row["way_id"]): row["way"]
            for row in self.assemble_lines
        }
        rows = [
            row | {"way": [[row["way"]]]}
            for row in self.assemble_lines
            if row["closed"] and row["n_points"] >= 4
        ]
        for row in self.of_kind("relation"):
            member_lines = [
                lines_by_key.get((row["country_code"], ref))
                for ref in {m["ref_id"] for m in row["members"] if m["kind"] == "way"}
            ]
            if (
                row["tags"].get("type") in ("multipolygon", "boundary")
                and member_lines
                and all(member_lines)
                and (polygons := stitch(member_lines))
            ):
                rows.append(row | {"osm_id": -row["relation_id"], "way": polygons})
        return [
            row
            | dict(zip("xy", shape.centroid))
            | {
                "n_shells": len(row["way"]),
                "n_holes": sum(len(polygon) - 1 for polygon in row["way"]),
                "n_points": len(shape.vertices),
                "plane_area": shape.area,
            }
            for row in rows
            if (shape := Shape(row["way"])).area > 0
        ]

    @property
    def area_candidates(self):
        lines_by_key = {
            (row["country_code"], row["way_id"]): row["way"]
            for row in self.assemble_lines
        }
        return [
            row | {"lines": [row["way"]]}
            for row in self.assemble_lines
            if row["closed"]
        ] + [
            row
            | {
                "osm_id": -row["relation_id"],
                "lines": [lines_by_key.get((row["country_code"], ref)) for ref in refs],
            }
            for row in self.of_kind("relation")
            if row["tags"].get("type") in ("multipolygon", "boundary")
            for refs in [
                {
                    member["ref_id"]
                    for member in row["members"]
                    if member["kind"] == "way"
                }
                or {None}
            ]
        ]

    @property
    def map_street_members(self):
        return [
            row
            | address(row["tags"])
            | member
            | {
                "rel_osm_id": row["relation_id"],
                "member_index": idx,
                "member_osm_id": member["ref_id"],
                "name": row["tags"].get("name"),
            }
            for row in self.of_kind("relation")
            if row["tags"].get("type") in ("associatedStreet", "street")
            for idx, member in enumerate(row["members"])
        ]

    @property
    def map_buildings(self):
        return [
            row
            | address(tags)
            | {
                "kind": tags["building"],
                "name": tags.get("name"),
                "housenumber": tags.get("addr:housenumber"),
            }
            for row in self.assemble_polygons
            if "building" in (tags := row["tags"])
        ]

    @property
    def map_point_layers(self):
        allowed_values = {
            "place": words(
                "country state region county city town village hamlet suburb locality"
            ),
            "natural": words(
                "peak volcano glacier cliff cave_entrance spring hot_spring geyser saddle rock stone sinkhole"
            ),
        }
        results = []
        for node in self.of_kind("node"):
            tags, point = node["tags"], to_mercator(node["lon"], node["lat"])
            row = (
                node
                | address({})
                | {
                    "osm_id": node["node_id"],
                    "name": tags.get("name"),
                    "way": point,
                    "x": point[0],
                    "y": point[1],
                    "n_points": 1,
                }
            )
            results += [
                row | {"layer": key, "kind": tags[key]}
                for key in allowed_values
                if "name" in tags and tags.get(key) in allowed_values[key]
            ]
            if "addr:housenumber" in tags:
                results.append(
                    row
                    | address(tags)
                    | {
                        "layer": "housenumber",
                        "kind": tags["addr:housenumber"],
                        "tags": None,
                    }
                )
        return results

    @property
    def map_area_layers(self):
        results = []
        for polygon_row in self.assemble_polygons:
            tags = polygon_row["tags"]
            row = (
                polygon_row
                | dict.fromkeys(words("place postal_code admin_level"))
                | {"name": tags.get("name")}
            )
            if "name" in tags and tags.get("boundary") == "administrative":
                admin_fields = {
                    "place": tags.get("place"),
                    "postal_code": tags.get("postal_code"),
                    "admin_level": as_integer(tags.get("admin_level")),
                }
                results.append(
                    row | admin_fields | {"layer": "admin", "kind": "administrative"}
                )
            if "name" in tags and tags.get("place") in words(
                "city town village hamlet"
            ):
                results.append(row | {"layer": "place", "kind": tags["place"]})
            if "name" in tags and tags.get("natural") in words(
                "water bay strait island islet glacier beach wetland peninsula cape"
            ):
                results.append(row | {"layer": "natural", "kind": tags["natural"]})
            if tags.get("boundary") == "postal_code":
                results.append(
                    row
                    | {
                        "layer": "postal",
                        "kind": None,
                        "name": None,
                        "postal_code": tags.get("postal_code"),
                    }
                )
        return results

    @property
    def map_line_layers(self):
        return [
            row | {"layer": key, "kind": tags[key], "name": tags["name"]}
            for row in self.assemble_lines
            if "name" in (tags := row["tags"])
            for key, allowed_values in LINE_VALUES.items()
            if tags.get(key) in allowed_values
            and (key == "waterway" or tags.get("area") != "yes")
        ]

    @cached_property
    def slim(self):
        return Import(
            {
                key: self.elements[key]
                | {"tags": remaining(self.elements[key]["tags"])}
                for key in self.kept
            }
        )

    @cached_property
    def layers(self):
        filtered = self.slim
        return {
            "areas": filtered.map_area_layers,
            "lines": filtered.map_line_layers,
            "points": filtered.map_point_layers,
            "buildings": [row | {"tags": None} for row in filtered.map_buildings],
            "street_members": filtered.map_street_members,
        }

    @property
    def import_extracts(self):
        output_rows = [
            {
                "target": target,
                "layer": target,
                "osm_id": row.get("rel_osm_id"),
                "n_points": 0,
                "n_tags": len(row["tags"] or ()),
            }
            | row
            for target, rows in self.layers.items()
            for row in rows
        ]
        return [
            rows[0] | {"n_rows": len(rows)}
            for rows in group_rows(
                output_rows, "country_code", "target", "layer", "osm_id"
            ).values()
        ]
