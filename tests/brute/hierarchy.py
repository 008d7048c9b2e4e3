"""Brute-force reference for a country's address build. Each property returns the rows of the same-named query."""

import math
import re
from collections import Counter
from functools import cache, cached_property

from tests.brute.geometry import (
    Shape,
    box_contains,
    chains,
    geodesic_areas,
    geodesic_lengths,
    geohash,
    hull_area,
    plain,
    to_degrees,
)
from tests.brute.rows import (
    TYPE_ORDER,
    as_integer,
    divergence,
    first,
    group_rows,
    deduplicate_rows,
    table,
    where,
    words,
)

SETTLEMENTS = words("city town village hamlet")
STREET_KINDS = words(
    "motorway trunk primary secondary tertiary trunk_link primary_link secondary_link tertiary_link residential "
    "living_street unclassified road pedestrian footway steps track construction proposed unknown"
)
CLASS_WEIGHTS = {
    "motorway": 1.0,
    "trunk": 1.0,
    "primary": 0.92,
    "secondary": 0.85,
    "tertiary": 0.78,
    "residential": 0.66,
    "unclassified": 0.64,
    "living_street": 0.62,
    "pedestrian": 0.58,
    "service": 0.5,
    "track": 0.45,
    "path": 0.42,
    "footway": 0.4,
}
LAYERS = words("areas lines points buildings street_members")


def position(point):
    return {"at": point, **dict(zip(("lon", "lat"), to_degrees(point)))}


def find_containing_areas(areas, point):
    return [
        area
        for area in areas
        if box_contains(area["shape"].box, point + point)
        and area["shape"].side(point) == 1
    ]


def cleaned(housenumber):
    return housenumber.strip("\"' ").lstrip("#№")


def usable(housenumber):
    return bool(re.match("[0-9]", cleaned(housenumber or "")))


def parse_place_attributes(row):
    return {
        "place": row["kind"],
        "postal_code": row["tags"].get("postal_code"),
        "admin_level": as_integer(row["tags"].get("admin_level")),
    }


class Country:
    def __init__(self, code, layers, wiki, offset=0):
        def load_layer(name, make_shape, *extra_keys):
            rows = deduplicate_rows(
                where(layers[name], country_code=code), "osm_id", *extra_keys
            )
            return [
                row
                | {
                    "shape": make_shape(plain(row["way"])),
                    "tags": row.get("tags") or {},
                }
                for row in rows
            ]

        self.code, self.offset = code, offset
        self.areas = load_layer("areas", Shape, "layer")
        self.footprints = load_layer("buildings", Shape)
        self.lines = load_layer("lines", lambda way: Shape(lines=[way]), "layer")
        self.points = load_layer("points", lambda way: Shape(points=[way]), "layer")
        self.members = where(layers["street_members"], country_code=code)
        scored_articles = [
            row
            for row in wiki
            if row["wd_page_title"] is not None and row["importance"] is not None
        ]
        self.wiki = {
            qid: max(row["importance"] for row in rows)
            for qid, rows in group_rows(scored_articles, "wd_page_title").items()
        }

    def state_at(self, point):
        return first(find_containing_areas(self.build_states, point), "osm_id").get(
            "osm_id"
        )

    @cached_property
    def build_country(self):
        ranked = sorted(
            where(self.areas, layer="admin", admin_level=2),
            key=lambda row: (-row["shape"].area, row["osm_id"]),
        )
        return [
            row | position(row["shape"].centroid) | {"plane_area": row["shape"].area}
            for row in ranked[:1]
        ]

    @cached_property
    def build_states(self):
        candidates = [
            row
            for row in where(self.areas, layer="admin")
            if row["place"] == "state" or row["admin_level"] == 4
        ]
        covered = [
            row
            for country in self.build_country
            for row in candidates
            if country["shape"].covers(row["shape"])
        ]
        return [
            row
            | position(row["shape"].centroid)
            | {"country_osm_id": country["osm_id"], "fallback": not covered}
            for country in self.build_country
            for row in covered or candidates
        ]

    @cached_property
    def admin_cities(self):
        return [
            row
            | position(row["shape"].centroid)
            | {"state_osm_id": min(state_ids), "origin": "admin"}
            for row in where(self.areas, layer="admin")
            if (row["admin_level"] or 0) >= 6 or row["place"] in SETTLEMENTS
            if (
                state_ids := [
                    state["osm_id"]
                    for state in self.build_states
                    if state["shape"].covers(row["shape"])
                ]
            )
        ]

    @cached_property
    def place_area_cities(self):
        existing_by_id = group_rows(self.admin_cities, "osm_id")
        return [
            row
            | position(row["shape"].centroid)
            | parse_place_attributes(row)
            | {"state_osm_id": state_id, "origin": "area"}
            for row in where(self.areas, layer="place", kind=SETTLEMENTS)
            if row["name"] is not None
            and row["osm_id"] not in existing_by_id
            and (state_id := self.state_at(row["shape"].centroid)) is not None
        ]

    @cached_property
    def backfill_point_cities(self):
        existing_cities = self.admin_cities + self.place_area_cities
        results = []
        existing_by_id = group_rows(existing_cities, "osm_id")
        for row in where(self.points, layer="place", kind=SETTLEMENTS):
            point = row["shape"].points[0]
            state_id, containing_cities = self.state_at(point), find_containing_areas(
                existing_cities, point
            )
            if (
                row["name"] is not None
                and state_id is not None
                and {city["place"] for city in containing_cities} == {None}
                and row["osm_id"] not in existing_by_id
            ):
                smallest_city = min(
                    containing_cities,
                    key=lambda city: (city["shape"].area, city["osm_id"]),
                )
                boundary = {
                    "shape": smallest_city["shape"],
                    "polygon_osm_id": smallest_city["osm_id"],
                }
                results.append(
                    row
                    | position(point)
                    | parse_place_attributes(row)
                    | boundary
                    | {"state_osm_id": state_id, "origin": "point"}
                )
        return results

    @cached_property
    def link_counties(self):
        cities = self.admin_cities + self.place_area_cities + self.backfill_point_cities
        results = []
        counties = where(cities, admin_level=6)
        for city in cities:
            needs_county = (
                city["place"] in ("village", "hamlet")
                if city["admin_level"] is None
                else city["admin_level"] > 7
            )
            candidates = (
                [
                    (county["shape"].area, county["osm_id"])
                    for county in find_containing_areas(counties, city["at"])
                ]
                if needs_county
                else []
            )
            results.append(
                city | {"county_osm_id": min(candidates)[1] if candidates else None}
            )
        return results

    @cached_property
    def city_importance(self):
        results = []
        default_populations = {
            "state": 2e6,
            "city": 5e5,
            "town": 3e4,
            "village": 2e3,
            "hamlet": 300,
        }
        for city in self.link_counties:
            population = float(
                re.sub("[^0-9]", "", city["tags"].get("population", ""))
                or default_populations.get(city["place"], 5000)
            )
            score = min(1.0, math.log(max(100, population)) / math.log(1e7))
            qid = city["tags"].get("wikidata")
            results.append(
                city
                | {
                    "population": population,
                    "population_score": score,
                    "importance": self.wiki.get(qid, score),
                    "from_wiki": qid in self.wiki,
                }
            )
        return results

    @cached_property
    def city(self):
        return {row["osm_id"]: row for row in self.city_importance}

    @cached_property
    def postal_areas(self):
        return [
            row
            | position(row["shape"].centroid)
            | {"postal_code": code, "state_osm_id": state["osm_id"]}
            for row in where(self.areas, layer="postal")
            if (
                code := (
                    row["tags"].get("postal_code")
                    if row["postal_code"] is None
                    else row["postal_code"]
                )
            )
            is not None
            for state in find_containing_areas(self.build_states, row["shape"].centroid)
        ]

    @cached_property
    def assign_roads_to_cities(self):
        def city_sort_key(city):
            place_order = {
                "state": 1,
                "city": 2,
                "hamlet": 3,
                "town": 4,
                "village": 5,
            }.get(city["place"], 6)
            admin_level = as_integer(city["tags"].get("admin_level"))
            return (
                place_order,
                -math.inf if admin_level is None else -admin_level,
                city["shape"].area,
                city["osm_id"],
            )

        cities = sorted(self.link_counties, key=city_sort_key)
        return [
            road
            | {"city_osm_id": city["osm_id"], "place_order": city_sort_key(city)[0]}
            for road in where(self.lines, layer="highway", kind=STREET_KINDS)
            if (
                city := next(
                    (
                        city
                        for city in cities
                        if city["shape"].contains_line(road["shape"])
                    ),
                    None,
                )
            )
        ]

    @cached_property
    def dropped_roads(self):
        def get_drop_reason(road):
            if road["kind"] not in STREET_KINDS:
                return "excluded_kind"
            return (
                "on_boundary"
                if any(
                    city["shape"].within(road["shape"], 0)
                    for city in self.link_counties
                )
                else "outside_cities"
            )

        assigned_by_id = group_rows(self.assign_roads_to_cities, "osm_id")
        return [
            road | {"reason": get_drop_reason(road)}
            for road in where(self.lines, layer="highway")
            if road["osm_id"] not in assigned_by_id
        ]

    @cached_property
    def cluster_road_pieces(self):
        return [
            line
            | {
                "cluster_id": first(cluster, "osm_id")["osm_id"],
                "cluster_size": len(cluster),
            }
            for same_name_lines in group_rows(self.lines, "layer", "name").values()
            for cluster in chains(
                same_name_lines, lambda a, b: a["shape"].within(b["shape"], 1000)
            )
            for line in cluster
        ]

    @cached_property
    def build_streets(self):
        results = []
        member_index = group_rows(
            where(self.members, member_role="street"), "member_osm_id", "name"
        )
        city_areas = {
            osm_id: city["shape"].in_degrees().area
            for osm_id, city in self.city.items()
        }
        for (name, city_id), roads in group_rows(
            self.assign_roads_to_cities, "name", "city_osm_id"
        ).items():
            for cluster in chains(
                roads, lambda a, b: a["shape"].within(b["shape"], 1000)
            ):
                shape = Shape.together([road["shape"] for road in cluster])
                shape.segments = list(
                    {tuple(sorted(segment)) for segment in shape.segments}
                )
                results.append(
                    first(cluster, "osm_id")
                    | position(shape.surface_point())
                    | {
                        "shape": shape,
                        "city_area": city_areas[city_id],
                        "osm_ids": sorted(road["osm_id"] for road in cluster),
                        "rel_osm_ids": sorted(
                            {
                                member["rel_osm_id"]
                                for road in cluster
                                for member in member_index[road["osm_id"], name]
                            }
                        ),
                    }
                )
        return results

    @cached_property
    def reassign_borough_streets(self):
        def resolve_parent_ids(city):
            should_reassign = (city["admin_level"] or 0) >= 9 and city[
                "county_osm_id"
            ] is not None
            return (
                {
                    "city_osm_id": city["county_osm_id"],
                    "district_osm_id": city["osm_id"],
                }
                if should_reassign
                else {"district_osm_id": None}
            )

        return [
            street | resolve_parent_ids(self.city[street["city_osm_id"]])
            for street in self.build_streets
        ]

    @cached_property
    def street_importance(self):
        max_importance_by_state = {
            state_id: max(city["importance"] for city in cities)
            for state_id, cities in group_rows(
                self.city_importance, "state_osm_id"
            ).items()
        }
        streets = self.reassign_borough_streets
        results = []
        for street, length in zip(
            streets, geodesic_lengths([street["shape"] for street in streets])
        ):
            city, weight = self.city[street["city_osm_id"]], CLASS_WEIGHTS.get(
                street["tags"].get("highway", "").lower(), 0.6
            )
            base_score = max(
                city["importance"], 0.8 * max_importance_by_state[city["state_osm_id"]]
            )
            length_bonus = min(
                0.1, max(0, math.log(max(length, 50) / 100) / math.log(50) * 0.1)
            )
            results.append(
                street
                | {
                    "base": base_score,
                    "class_weight": weight,
                    "length_m": length,
                    "importance": base_score * min(1, weight + length_bonus),
                }
            )
        return results

    @cached_property
    def street_postcodes(self):
        buildings_by_street = group_rows(self.build_buildings, "street_osm_id")
        results = []
        for street in self.street_importance:
            counts, tagged_postcode = Counter(
                building["postcode"]
                for building in buildings_by_street[street["osm_id"]]
                if building["postcode"]
            ), street["tags"].get("addr:postcode")
            postcodes = (
                [tagged_postcode]
                if tagged_postcode and tagged_postcode not in counts
                else []
            ) + sorted(counts, key=lambda code: (-counts[code], code))
            results.append(street | {"postcodes": postcodes or None})
        return results

    @cached_property
    def locate_natural_features(self):
        sources = {
            "point": where(
                self.points,
                layer="natural",
                kind=words(
                    "peak volcano glacier cliff cave_entrance hot_spring geyser saddle rock stone sinkhole"
                ),
            ),
            "area": where(
                self.areas,
                layer="natural",
                kind=words(
                    "water bay strait lake reservoir island islet glacier beach peninsula cape"
                ),
            ),
            "line": where(self.lines, layer="waterway", kind=("river", "canal")),
        }
        major_cities = [
            city | {"rank": -city["importance"]}
            for city in where(self.city_importance, place=("city", "town"))
            if city["importance"] >= 0.5
        ]
        return [
            row
            | position(centroid := row["shape"].centroid)
            | {
                "state_osm_id": self.state_at(centroid),
                "city_osm_id": first(
                    find_containing_areas(major_cities, centroid), "rank", "osm_id"
                ).get("osm_id"),
            }
            for row in deduplicate_rows(
                [
                    row | {"source": source}
                    for source, rows in sources.items()
                    for row in rows
                    if row["name"]
                ],
                "osm_id",
            )
        ]

    @cached_property
    def score_natural_features(self):
        areas = where(self.locate_natural_features, source="area")
        results = []
        area_m2_by_id = dict(
            zip(
                (row["osm_id"] for row in areas),
                geodesic_areas([row["shape"] for row in areas]),
            )
        )
        for row in self.locate_natural_features:
            area_score = (
                0.25
                + math.log(max(1, math.sqrt(area_m2_by_id.get(row["osm_id"], 0) / 1e6)))
                / 15
            )
            elevation = re.sub("[^0-9.]", "", row["tags"].get("ele", ""))
            elevation = (
                float(elevation) if re.fullmatch(r"\d+\.?\d*|\.\d+", elevation) else 500
            )
            scores = {
                "water": min(1, area_score),
                "island": min(0.9, area_score),
                "peak": min(0.9, 0.2 + elevation / 10000),
                "volcano": 0.55,
                "glacier": 0.4,
            }
            score = None if row["source"] == "line" else scores.get(row["kind"], 0.2)
            results.append(
                row
                | {
                    "own_score": score,
                    "importance": self.wiki.get(row["tags"].get("wikidata"), score),
                }
            )
        return results

    @cached_property
    def merge_natural_features(self):
        rivers = where(self.locate_natural_features, source="line")
        results = []
        length_m_by_id = dict(
            zip(
                (row["osm_id"] for row in rivers),
                geodesic_lengths([row["shape"] for row in rivers]),
            )
        )
        for members in group_rows(
            self.score_natural_features, "name", "kind", "state_osm_id"
        ).values():
            lon, lat = (
                Shape.together([member["shape"] for member in members])
                .in_degrees()
                .surface_point(1e-11)
            )
            if members[0]["source"] == "line":
                importance = min(
                    0.55,
                    0.25
                    + math.log(
                        max(
                            1,
                            sum(length_m_by_id[member["osm_id"]] for member in members)
                            / 1000,
                        )
                    )
                    / 20,
                )
            else:
                importance = max(member["importance"] for member in members)
            results.append(
                first(members, "osm_id")
                | {
                    "n_members": len(members),
                    "importance": importance,
                    "lon": lon,
                    "lat": lat,
                }
            )
        return results

    @cached_property
    def addresses(self):
        points = [
            row | {"source": "point", "housenumber": row["kind"]}
            for row in where(self.points, layer="housenumber")
        ]
        return [
            {
                "source": "building",
                "unit": row["addr_unit"],
                "postcode": row["addr_postcode"],
            }
            | row
            for row in self.footprints + points
        ]

    @cached_property
    def clean_housenumbers(self):
        return [
            row | {"raw": raw, "cleaned": cleaned(raw), "usable": usable(raw)}
            for row in self.addresses
            if (raw := row["housenumber"]) is not None
        ]

    @cached_property
    def match_addresses_by_name(self):
        streets_by_name = group_rows(self.build_streets, "name")
        return [
            row
            | {
                "street_osm_id": street["osm_id"],
                "distance": row["shape"].distance(street["shape"]),
            }
            for row in self.addresses
            if row["housenumber"]
            and (row["source"] == "building" or row["addr_street"])
            for street in streets_by_name[row["addr_street"]]
            if row["shape"].within(street["shape"], 400)
        ]

    @cached_property
    def stream_address_matching(self):
        roads_by_name = group_rows(where(self.lines, layer="highway"), "name")
        results = []
        for row in where(self.addresses, source="point"):
            distances = {
                road["osm_id"]: row["shape"].distance(road["shape"])
                for road in roads_by_name[row["addr_street"] or None]
                if row["shape"].within(road["shape"], 400)
            }
            min_dist = min(distances.values(), default=None)
            road_id = min(
                (
                    osm_id
                    for osm_id, dist in distances.items()
                    if dist - min_dist <= 1e-6
                ),
                default=None,
            )
            results.append(
                row
                | {
                    "road_osm_id": road_id,
                    "distance": min_dist,
                    "outcome": "matched" if distances else "unmatched",
                }
            )
        return results

    @cached_property
    def match_buildings_by_relation(self):
        footprints_by_id = group_rows(
            where(self.addresses, source="building"), "osm_id"
        )
        results = []
        streets_by_relation = group_rows(
            [
                street | {"rel": rel_id}
                for street in self.build_streets
                for rel_id in street["rel_osm_ids"]
            ],
            "rel",
        )
        building_members = where(
            self.members, member_role=("house", "address", "building", "")
        )
        for (osm_id, rel_id), members in group_rows(
            building_members, "member_osm_id", "rel_osm_id"
        ).items():
            fallback_postcode = min(
                (
                    member["addr_postcode"]
                    for member in members
                    if member["addr_postcode"] is not None
                ),
                default=None,
            )
            results += [
                row
                | {
                    "rel_osm_id": rel_id,
                    "street_osm_id": street["osm_id"],
                    "postcode": (
                        fallback_postcode
                        if row["postcode"] is None
                        else row["postcode"]
                    ),
                }
                for row in footprints_by_id[osm_id]
                for street in streets_by_relation[rel_id]
            ]
        return results

    @cached_property
    def building_candidates(self):
        name_matches = [
            row
            | {
                "method": "name" if row["source"] == "building" else "point",
                "rel_osm_id": 0,
            }
            for row in self.match_addresses_by_name
        ]
        rel_matches = [
            row | {"method": "relation", "distance": 0}
            for row in self.match_buildings_by_relation
        ]
        results = []
        for matches in group_rows(name_matches + rel_matches, "osm_id").values():
            matches = (
                where(matches, method="name")
                or where(matches, method="relation")
                or matches
            )
            min_dist = min(match["distance"] for match in matches)
            results.append(
                first(
                    [
                        match
                        for match in matches
                        if match["distance"] - min_dist <= 1e-6
                    ],
                    "street_osm_id",
                    "rel_osm_id",
                )
            )
        return results

    @cached_property
    def build_buildings(self):
        return [
            first(members, "osm_id")
            | position(
                (
                    shape := Shape.together([member["shape"] for member in members])
                ).surface_point()
            )
            | {
                "shape": shape,
                "members": members,
                "housenumber": cleaned(housenumber),
                "osm_ids": sorted(member["osm_id"] for member in members),
            }
            for (_, housenumber, _), rows in group_rows(
                self.building_candidates, "street_osm_id", "housenumber", "unit"
            ).items()
            if usable(housenumber)
            for cluster in chains(rows, lambda a, b: a["shape"].within(b["shape"], 100))
            for members in group_rows(cluster, "postcode").values()
        ]

    @cached_property
    def synthetic_postcodes(self):
        buildings = [
            row
            for row in self.build_buildings
            if row["postcode"] and len(self.postal_areas) < 1000
        ]
        buildings_with_state = [
            row | {"state": state["osm_id"]}
            for row in buildings
            for state in find_containing_areas(self.build_states, row["at"])
        ]
        results = []
        for (code, state_id), members in group_rows(
            buildings_with_state, "postcode", "state"
        ).items():
            if len(members) >= 5:
                shape = Shape.together([member["shape"] for member in members])
                results.append(
                    dict(zip(("lon", "lat"), shape.in_degrees().centroid))
                    | {
                        "country_code": self.code,
                        "postal_code": code,
                        "state_osm_id": state_id,
                        "n_buildings": len(members),
                        "hull_area": hull_area(shape.vertices),
                    }
                )
        return results

    @cached_property
    def address_points_in_buildings(self):
        buildings_by_x_bucket = group_rows(
            [
                row | {"strip": x_bucket}
                for row in self.footprints
                for x_bucket in range(
                    int(row["shape"].box[0] // 100), int(row["shape"].box[2] // 100) + 1
                )
            ],
            "strip",
        )
        return [
            {
                "country_code": self.code,
                "point_osm_id": point["osm_id"],
                "building_osm_id": building["osm_id"],
                "housenumber": point["kind"],
                "agreement": (
                    "fills"
                    if not building["housenumber"]
                    else (
                        "same"
                        if building["housenumber"] == point["kind"]
                        else "differs"
                    )
                ),
            }
            for point in where(self.points, layer="housenumber")
            for building in buildings_by_x_bucket[int(point["shape"].box[0] // 100)]
            if building["shape"].side(point["shape"].points[0]) >= 0
        ]

    @cached_property
    def address_match_report(self):
        method_by_id = {
            row["osm_id"]: row["method"] for row in self.building_candidates
        }
        streets_by_name = group_rows(self.build_streets, "name")

        def get_match_outcome(row):
            conditions = {
                "no_number": not row["housenumber"],
                "bad_number": not usable(row["housenumber"]),
                "by_name": method_by_id.get(row["osm_id"]) == "name",
                "by_relation": method_by_id.get(row["osm_id"]) == "relation",
                "no_street_name": not row["addr_street"],
                "unknown_street": row["addr_street"] not in streets_by_name,
                "too_far": True,
            }
            return next(outcome for outcome, is_met in conditions.items() if is_met)

        counts = Counter(map(get_match_outcome, self.footprints))
        return [
            {
                "country_code": self.code,
                "outcome": outcome,
                "n_buildings": count,
                "share": count / counts.total(),
            }
            for outcome, count in counts.items()
        ]

    @cached_property
    def street_name_suggestions(self):
        matches_by_key = group_rows(self.match_addresses_by_name, "source", "osm_id")
        results = []
        for row in self.addresses:
            if (
                row["housenumber"]
                and row["addr_street"]
                and (row["source"], row["osm_id"]) not in matches_by_key
            ):
                nearby_streets = [
                    street
                    for street in self.build_streets
                    if row["shape"].within(street["shape"], 400)
                ]
                candidates = sorted(
                    (
                        divergence(row["addr_street"].lower(), street["name"].lower()),
                        row["shape"].distance(street["shape"]),
                        street["osm_id"],
                        street["name"],
                    )
                    for street in nearby_streets
                )
                results += [
                    row
                    | dict(
                        zip(
                            words("divergence distance street_osm_id street_name"),
                            best_match,
                        )
                    )
                    for best_match in candidates[:1]
                    if best_match[0] <= 0.3
                ]
        return results

    @cached_property
    def postcode_conflicts(self):
        postal_areas = where(self.areas, layer="postal")
        results = []
        for row in self.footprints:
            containing_areas = (
                find_containing_areas(postal_areas, row["shape"].surface_point())
                if row["addr_postcode"]
                else []
            )
            postcodes = {
                (
                    area["tags"].get("postal_code")
                    if area["postal_code"] is None
                    else area["postal_code"]
                )
                for area in containing_areas
            } - {None}
            if postcodes and row["addr_postcode"] not in postcodes:
                results.append(row | {"mapped_postcodes": sorted(postcodes)})
        return results

    @cached_property
    def build_address_tables(self):
        tables = {
            "street": (self.street_postcodes, "city_osm_id", "name"),
            "building": (self.build_buildings, "street_osm_id", "housenumber"),
            "city": (self.city_importance, "state_osm_id", "name"),
            "state": (self.build_states, "country_osm_id", "name"),
            "country": (self.build_country, None, "name"),
            "natural_feature": (self.merge_natural_features, "state_osm_id", "name"),
            "postcode": (self.postal_areas, "state_osm_id", "postal_code"),
        }
        null_defaults = dict.fromkeys(words("osm_id internal_id compact_id importance"))
        results = []
        sequence_id = max(self.offset, 1)
        for kind in TYPE_ORDER:
            (rows, parent_col, label_col), internal_ids = tables[kind], {}
            for row_number, row in enumerate(
                sorted(
                    rows,
                    key=lambda row: (geohash(row["lon"], row["lat"]), row["osm_id"]),
                ),
                1,
            ):
                sequence_id += 1
                results.append(
                    null_defaults
                    | row
                    | {
                        "object_type": kind,
                        "parent_osm_id": row.get(parent_col),
                        "label": row[label_col],
                        "internal_id": internal_ids.setdefault(
                            row["osm_id"], sequence_id
                        ),
                        "drawn_id": sequence_id,
                        "compact_id": (
                            self.offset + row_number
                            if kind in ("street", "building")
                            else None
                        ),
                    }
                )
        return results + [
            null_defaults
            | row
            | {
                "object_type": "postcode",
                "parent_osm_id": row["state_osm_id"],
                "label": row["postal_code"],
            }
            for row in self.synthetic_postcodes
        ]


class Hierarchy:
    """Expose the union of all countries' rows for each query as an attribute of the same name."""

    def __init__(self, layers, wiki):
        country_codes = {
            row["country_code"] for rows in layers.values() for row in rows
        }
        self.countries = [Country(code, layers, wiki) for code in sorted(country_codes)]

    @classmethod
    @cache
    def of(cls, data_dir):
        return cls(
            {name: table(data_dir, f"imp_{name}") for name in LAYERS},
            table(data_dir, "wiki_articles"),
        )

    def __getattr__(self, query_name):
        return [
            row for country in self.countries for row in getattr(country, query_name)
        ]
