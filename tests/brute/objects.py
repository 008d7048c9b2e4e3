"""Brute-force ID assignment, restore and validation. Each property returns the expected rows of the same-named query."""

import unicodedata
from functools import cached_property
from itertools import groupby
from statistics import fmean

from tests.brute.geometry import geohash, great_circle
from tests.brute.hierarchy import Country, Hierarchy
from tests.brute.importing import Import
from tests.brute.rows import (
    TYPE_ORDER,
    divergence,
    first,
    group_rows,
    table,
    where,
    words,
)

SHARED_TYPES = words("country state city natural_feature")
NAMED_TYPES = words("state city street natural_feature")
LANGUAGES = {
    "AT": "de",
    "BE": "fr",
    "CH": "de",
    "DE": "de",
    "ES": "es",
    "FR": "fr",
    "GB": "en",
    "LU": "fr",
    "RU": "ru",
}


def sort_for_id_assignment(rows):
    return sorted(
        rows,
        key=lambda row: (
            row["country_code"],
            TYPE_ORDER.index(row["object_type"]),
            geohash(row["lon"], row["lat"]),
            row["osm_id"],
        ),
    )


def restore_country(store, dump):
    """Return the store with one country's rows replaced by its dump."""
    country_code = dump[0]["country_code"]
    deleted_keys = {
        (row["object_type"], row["osm_id"])
        for row in where(store, country_code=country_code)
    }
    retained_rows = [
        row
        | {
            f"{parent_type}_osm_id": None
            for parent_type in ("city", "state")
            if row["object_type"] == "natural_feature"
            and (parent_type, row[f"{parent_type}_osm_id"]) in deleted_keys
        }
        for row in store
        if row["country_code"] != country_code
    ]
    existing_keys = {
        (row["object_type"], row["osm_id"])
        for row in where(retained_rows, object_type=SHARED_TYPES)
    }
    return retained_rows + [
        row for row in dump if (row["object_type"], row["osm_id"]) not in existing_keys
    ]


class Objects:
    def __init__(self, data_dir):
        self.folder = data_dir
        self.store, self.dumps, self.wiki, self.gazetteer = (
            table(data_dir, name)
            for name in words("store_objects dump_objects wiki_articles gazetteer")
        )
        self.stored = group_rows(self.store, "country_code", "object_type", "osm_id")
        self.top = max((row["internal_id"] for row in self.store), default=0)

    def before(self, row):
        return first(
            self.stored[row["country_code"], row["object_type"], row["osm_id"]],
            "internal_id",
        )

    @property
    def assign_compact_ids(self):
        result, offset = [], self.top
        for _, rows in sorted(group_rows(self.dumps, "country_code").items()):
            streets, buildings = (
                [
                    row
                    | {
                        "new_id": offset + rank,
                        "geohash": geohash(row["lon"], row["lat"]),
                        "new_street_id": None,
                    }
                    for rank, row in enumerate(sorted_rows, 1)
                ]
                for sorted_rows in (
                    sort_for_id_assignment(where(rows, object_type=kind))
                    for kind in ("street", "building")
                )
            )
            new_ids = {
                street["compact_id"]: street["new_id"] for street in reversed(streets)
            } | {None: None}
            result += streets + [
                building | {"new_street_id": new_ids.get(building["street_id"])}
                for building in buildings
            ]
            offset += len(rows)
        return result

    @property
    def assign_internal_ids(self):
        rows = [
            row | {"new_internal_id": max(self.top, 1) + rank}
            for rank, row in enumerate(sort_for_id_assignment(self.dumps), 1)
        ]
        return [
            row | {"owns_alias": index == 0}
            for group in group_rows(rows, "country_code", "osm_id").values()
            for index, row in enumerate(group)
        ]

    @property
    def reuse_internal_ids(self):
        new_rows = sort_for_id_assignment(
            row for row in self.dumps if not self.before(row)
        )
        return [
            row | {"stable_id": stored["internal_id"], "reused": True}
            for row in self.dumps
            if (stored := self.before(row))
        ] + [
            row | {"stable_id": max(self.top, 1) + rank, "reused": False}
            for rank, row in enumerate(new_rows, 1)
        ]

    @property
    def geohash_cells(self):
        cells = group_rows(
            [row | {"geohash": geohash(row["lon"], row["lat"])} for row in self.store],
            "country_code",
            "geohash",
        )
        return [
            rows[0]
            | {
                "n_objects": len(rows),
                "n_streets": len(where(rows, object_type="street")),
                "n_buildings": len(where(rows, object_type="building")),
                "min_internal_id": min(row["internal_id"] for row in rows),
            }
            for rows in cells.values()
        ]

    @cached_property
    def restore_dumps(self):
        store = self.store
        for _, dump in sorted(group_rows(self.dumps, "country_code").items()):
            store = restore_country(store, dump)
        return store

    @cached_property
    def imported(self):
        return Import.of(self.folder).layers

    @property
    def extract_countries(self):
        return Hierarchy(self.imported, self.wiki).build_address_tables

    @property
    def run_countries(self):
        store, offset, extracted = self.store, self.top, []
        for country_code in sorted(
            group_rows(table(self.folder, "map_nodes"), "country_code").keys()
            & LANGUAGES.keys()
        ):
            dump = [
                row | {"id_offset": offset}
                for row in Country(
                    country_code, self.imported, self.wiki, offset
                ).build_address_tables
            ]
            store, offset, extracted = (
                restore_country(store, dump),
                max(row.get("drawn_id", 0) for row in dump),
                extracted + dump,
            )
        stored = group_rows(store, "country_code", "object_type")
        return [
            rows[0]
            | {
                "n_extracted": len(rows),
                "n_stored": len(stored[key]),
                "first_id": min(ids, default=None),
                "last_id": max(ids, default=None),
            }
            for key, rows in group_rows(
                extracted, "country_code", "object_type"
            ).items()
            for ids in [{row["internal_id"] for row in rows} - {None}]
        ]

    @cached_property
    def name_rule_status(self):
        streets_by_city = group_rows(
            where(self.dumps, object_type="street"), "country_code", "city_osm_id"
        )

        def get_status(row):
            categories = [unicodedata.category(char) for char in row["name"] or ""]
            if not any(category.startswith("L") for category in categories):
                return 2
            is_empty_city = (
                row["object_type"] == "city"
                and (row["country_code"], row["osm_id"]) not in streets_by_city
            )
            return int(len(categories) < 3 or "Cc" in categories or is_empty_city)

        return [
            row
            | {
                "validation_status": get_status(row),
                "validation_score": (1.0, 0.5, 0.0)[get_status(row)],
            }
            for row in where(self.dumps, object_type=NAMED_TYPES)
        ]

    @staticmethod
    def _flags(pairs, source, threshold):
        return [
            city
            | {
                "source": source,
                "flag_type": "name_changed",
                "old_value": ref_name,
                "new_value": city["name"],
                "divergence": distance,
            }
            for city, ref_name in pairs
            if None not in (city["name"], ref_name)
            and (distance := divergence(city["name"], ref_name)) > threshold
        ]

    @cached_property
    def wiki_name_flags(self):
        articles = group_rows(
            [row for row in self.wiki if row["wd_page_title"] is not None],
            "wd_page_title",
            "lang",
        )
        pairs = [
            (city, title)
            for city in where(self.dumps, object_type="city")
            for title in group_rows(
                articles[
                    (city["tags"] or {}).get("wikidata"),
                    LANGUAGES.get(city["country_code"]),
                ],
                "title",
            )
        ]
        return self._flags(pairs, "wikidata", 0.30)

    @cached_property
    def nearest_gazetteer_place(self):
        places = group_rows(
            where(self.gazetteer, feature_class=("P", "A")), "country_code"
        )
        result = []
        for city in where(self.dumps, object_type="city"):
            candidates = [
                (great_circle(city, place), place["place_id"], place["name"])
                for place in places[city["country_code"]]
            ]
            nearest = min(
                (candidate for candidate in candidates if candidate[0] <= 10000),
                default=(None, None, None),
            )
            result.append(
                city | dict(zip(words("distance_m place_id place_name"), nearest))
            )
        return result

    @cached_property
    def gazetteer_name_flags(self):
        return self._flags(
            [(city, city["place_name"]) for city in self.nearest_gazetteer_place],
            "geonames",
            0.35,
        )

    @property
    def validate_dumps(self):
        wiki = group_rows(self.wiki_name_flags, "internal_id")
        gazetteer = group_rows(self.gazetteer_name_flags, "internal_id")
        return [
            row
            | {
                "n_wiki_flags": len(wiki[row["internal_id"]]),
                "n_gazetteer_flags": len(gazetteer[row["internal_id"]]),
            }
            for row in self.name_rule_status
        ]

    @property
    def publish_validated_dumps(self):
        key_cols = "country_code", "object_type", "osm_id"
        validated, restored, previous = (
            {
                key: rows[0]
                for key, rows in group_rows(
                    where(objects, object_type=NAMED_TYPES), *key_cols
                ).items()
            }
            for objects in (
                self.validate_dumps,
                self.restore_dumps,
                where(
                    self.store,
                    country_code=tuple(group_rows(self.dumps, "country_code")),
                ),
            )
        )
        result = []
        for key in validated.keys() | restored.keys() | previous.keys():
            old, new = (
                snapshot.get(key, {}).get("name") for snapshot in (previous, validated)
            )
            change = (
                "name_added"
                if old is None
                else "name_deleted" if new is None else "name_changed"
            )
            row = {
                "validation_status": 0,
                "validation_score": 1.0,
                "n_wiki_flags": 0,
                "n_gazetteer_flags": 0,
            }
            row |= (
                validated.get(key, {})
                | dict(zip(key_cols, key))
                | {"name_flag": None if old == new else change}
            )
            row |= restored.get(
                key,
                dict.fromkeys(words("internal_id validation_status validation_score")),
            )
            if (
                key in restored
                or row["name_flag"]
                or row["n_wiki_flags"]
                or row["n_gazetteer_flags"]
            ):
                result.append(row | {"stored": key in restored})
        return result

    @cached_property
    def review_queue(self):
        rows_by_reason = {
            "gazetteer": self.gazetteer_name_flags,
            "renamed": [
                row
                for row in self.name_rule_status
                if len({row["name"], self.before(row).get("name")} - {None}) == 2
            ],
            "rules": where(self.name_rule_status, validation_status=(1, 2)),
            "wiki": self.wiki_name_flags,
        }
        flagged = {
            reason: group_rows(rows, "internal_id")
            for reason, rows in rows_by_reason.items()
        }
        rows = [
            row | {"reasons": reasons}
            for row in self.dumps
            if (
                reasons := [
                    reason
                    for reason in flagged
                    if row["internal_id"] in flagged[reason]
                ]
            )
        ]
        rows.sort(
            key=lambda row: (
                row["importance"] is None,
                -(row["importance"] or 0),
                row["internal_id"],
            )
        )
        return [
            row | {"queue_position": position}
            for queue in group_rows(rows, "country_code").values()
            for position, row in enumerate(queue, 1)
        ]

    @cached_property
    def nearest_peer_objects(self):
        return [
            {
                "internal_id": row["internal_id"],
                "peer_internal_id": peer_id,
                "peer_rank": rank,
                "distance_m": distance,
            }
            for rows in group_rows(
                where(self.dumps, object_type=("city", "street")),
                "country_code",
                "object_type",
                "admin_level",
            ).values()
            for row in rows
            for rank, (distance, peer_id) in enumerate(
                sorted(
                    (great_circle(row, other), other["internal_id"])
                    for other in rows
                    if other is not row
                )[:10],
                1,
            )
        ]

    @property
    def spatial_neighbour_graph(self):
        flagged = group_rows(
            where(self.review_queue, object_type=("city", "street")), "internal_id"
        )
        result = []
        peer_groups = group_rows(self.dumps, "country_code", "object_type")
        for centre_id, (centre,) in flagged.items():
            radius_m = 50000 if centre["object_type"] == "city" else 1000
            distances = {
                row["internal_id"]: great_circle(centre, row)
                for row in peer_groups[centre["country_code"], centre["object_type"]]
            }
            edges = {
                peer_id: dist
                for peer_id, dist in distances.items()
                if dist <= radius_m and peer_id != centre_id
            }
            result.append(
                centre
                | {
                    "n_neighbours": len(edges),
                    "n_flagged_neighbours": len(edges.keys() & flagged.keys()),
                    "mean_distance_m": fmean(edges.values()) if edges else None,
                }
            )
        return result

    @cached_property
    def address_format_features(self):
        def get_number_format(house_number):
            char_classes = (
                (
                    "9"
                    if char in "0123456789"
                    else "a" if unicodedata.category(char)[0] == "L" else char
                )
                for char in house_number
            )
            return "".join(
                kind if kind in "9a" else "".join(run)
                for kind, run in groupby(char_classes)
            )

        streets = group_rows(
            [
                row
                for row in where(self.dumps, object_type="street")
                if row["compact_id"] is not None
            ],
            "country_code",
            "compact_id",
        )
        buildings = [
            row | {"band": row["lat"] // 0.01}
            for row in where(self.dumps, object_type="building")
        ]
        result = []
        bands = group_rows(buildings, "country_code", "band")
        for building in buildings:
            street = first(
                streets[building["country_code"], building["street_id"]], "internal_id"
            )
            candidates = (
                other
                for step in (-1, 0, 1)
                for other in bands[building["country_code"], building["band"] + step]
            )
            result.append(
                building
                | {
                    "number_format": (
                        None
                        if building["housenumber"] is None
                        else get_number_format(building["housenumber"])
                    ),
                    "street_distance_m": (
                        great_circle(building, street) if street else None
                    ),
                    "street_name_length": (
                        None if street.get("name") is None else len(street["name"])
                    ),
                    "n_neighbours": sum(
                        great_circle(building, other) <= 100 for other in candidates
                    )
                    - 1,
                }
            )
        return result
