"""The address build pipeline: its steps, their dependencies and the output tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from placeloom.functions.geodesy import geodesic_length
from placeloom.operators.containment import AreaIndex
from placeloom.operators.relational import skew_join, union_all
from placeloom.plans.hierarchy import (
    buildings,
    cities,
    ids,
    importance,
    natural,
    objects,
    postcodes,
    regions,
    streets,
)
from placeloom.plans.hierarchy.dissolving import (
    DissolveResult,
    dissolve_buildings,
    dissolve_streets,
)
from placeloom.plans.hierarchy.importance import Weights
from placeloom.plans.hierarchy.tables import AddressTables
from placeloom.plans.steps import Steps, step
from placeloom.session import run_concurrently, limit_arrow_batch_bytes
from placeloom.sources.tables import Layers
from placeloom.storage.scratch import materialize, stage_bucketed, stage_table


class AddressBuild(Steps):
    """Pipeline that builds the address tables for any number of countries at once.

    Steps run lazily on first access, so only the required ones are computed. Results shared by
    several downstream steps are materialized, and the large tables are prepared concurrently with the
    small, sequential boundary steps. Tables that scale with roads and buildings are staged as Parquet,
    so that column pruning skips geometry where it is not needed. Roads and addresses are also bucketed
    by id, so that joining results back to them does not shuffle their geometry.

    With `dissolve`, the final street and building geometry is the union of their members, and streets
    are ranked by its length. Otherwise member geometries are only collected, and overlaps count twice.
    """

    def __init__(
        self,
        layers: Layers,
        wiki: DataFrame | None = None,
        weights: Weights = Weights(),
        dissolve: bool = False,
    ):
        super().__init__(layers.areas.sparkSession)
        limit_arrow_batch_bytes(self.spark)
        self.layers = layers
        self._wiki = wiki
        self._weights = weights
        self._dissolve = dissolve

    @step
    def articles(self) -> DataFrame | None:
        return importance.stage_article_importance(self._wiki)

    # Countries and states

    @step
    def areas(self) -> DataFrame:
        return stage_table(
            regions.measure_areas(self.layers.areas.where("layer != 'natural'")),
            "areas",
        )

    @step
    def countries(self) -> DataFrame:
        return regions.pick_countries(self.areas)

    @step
    def states(self) -> DataFrame:
        return materialize(
            regions.find_states(regions.state_candidates(self.areas), self.countries)
        )

    @step
    def possible_state_index(self) -> AreaIndex:
        return AreaIndex.of(
            regions.state_candidates(self.areas), ["osm_id AS state_osm_id"]
        )

    @step
    def state_index(self) -> AreaIndex:
        self.prepare("states", "possible_state_index")
        return self.possible_state_index.labelled(
            self.states.selectExpr("osm_id AS state_osm_id", "country_code"),
            cities.STATE_KEY,
        )

    # Cities

    @step
    def covered_boundaries(self) -> DataFrame:
        return materialize(
            cities.covered_boundaries(self.areas, self.possible_state_index)
        )

    @step
    def boundary_cities(self) -> DataFrame:
        self.prepare("states", "covered_boundaries")
        return cities.cities_from_boundaries(
            self.areas, self.covered_boundaries, self.states
        )

    @step
    def polygon_cities(self) -> DataFrame:
        return materialize(
            cities.add_place_areas(self.boundary_cities, self.areas, self.state_index)
        )

    @step
    def city_polygons(self) -> DataFrame:
        return self.polygon_cities.select(*cities.POLYGON_KEY, "way")

    @step
    def city_index(self) -> AreaIndex:
        return AreaIndex.of(
            self.polygon_cities,
            ["polygon_osm_id", "polygon_area", "place AS polygon_place"],
        )

    @step
    def point_cities(self) -> DataFrame:
        return cities.cities_from_points(
            self.layers.points, self.polygon_cities, self.city_index, self.state_index
        )

    @step
    def cities(self) -> DataFrame:
        return materialize(
            self.polygon_cities.drop("way").unionByName(self.point_cities)
        )

    @step
    def linked_cities(self) -> DataFrame:
        return cities.with_counties(self.cities, self.city_index)

    @step
    def scored_cities(self) -> DataFrame:
        return importance.score_cities(self.cities, self.articles, self._weights)

    # Streets

    @step
    def all_roads(self) -> DataFrame:
        return stage_bucketed(
            streets.filter_street_roads(self.layers.lines), "roads", regions.OBJECT_KEY
        )

    @step
    def road_holders(self) -> DataFrame:
        self.prepare("city_index", "all_roads")
        return materialize(
            self.city_index.containing_lines(
                self.all_roads.select(*regions.OBJECT_KEY, "way")
            )
        )

    @step
    def roads(self) -> DataFrame:
        self.prepare("cities", "road_holders")
        return stage_table(
            streets.assign_roads(self.all_roads, self.road_holders, self.cities),
            "city-roads",
        )

    @step
    def streets(self) -> DataFrame:
        return stage_table(streets.merge_roads(self.roads), "streets")

    @step
    def street_members(self) -> DataFrame:
        return stage_table(streets.street_members(self.roads), "street-members")

    @step
    def street_relations(self) -> DataFrame:
        return streets.street_relations(self.streets, self.layers.street_members)

    # Buildings

    @step
    def addresses(self) -> DataFrame:
        all_addresses = buildings.union_addresses(
            self.layers.buildings, self.layers.points
        )
        return stage_bucketed(
            all_addresses, "addresses", regions.OBJECT_KEY, ["source"]
        )

    @step
    def name_matches(self) -> DataFrame:
        self.prepare("addresses", "streets")
        return buildings.match_by_name(self.addresses, self.streets)

    @step
    def relation_matches(self) -> DataFrame:
        self.prepare("addresses", "streets")
        return buildings.match_by_relation(
            self.addresses, self.layers.street_members, self.street_relations
        )

    @step
    def best_relation_matches(self) -> DataFrame:
        candidate_streets = buildings.first_street_per_relation(self.street_relations)
        return buildings.match_by_relation(
            self.addresses, self.layers.street_members, candidate_streets
        )

    @step
    def candidates(self) -> DataFrame:
        self.prepare("name_matches", "best_relation_matches")
        matched_addresses = buildings.choose_streets(
            self.addresses, self.name_matches, self.best_relation_matches
        )
        return stage_table(matched_addresses, "candidates")

    @step
    def buildings(self) -> DataFrame:
        return buildings.merge_candidates(self.candidates)

    @step
    def building_members(self) -> DataFrame:
        return stage_table(
            buildings.building_members(self.candidates), "building-members"
        )

    # Postcodes and natural features

    @step
    def postal_areas(self) -> DataFrame:
        return postcodes.locate_postal_areas(self.areas, self.state_index)

    @step
    def features(self) -> DataFrame:
        return stage_table(
            natural.collect_features(
                self.layers.points, self.layers.areas, self.layers.lines
            ),
            "nature",
        )

    @step
    def located_features(self) -> DataFrame:
        self.prepare("features", "cities")
        return natural.locate_features(
            self.features, self.state_index, self.scored_cities, self.city_index
        )

    @step
    def merged_features(self) -> DataFrame:
        return natural.merge_pieces(
            importance.score_features(self.located_features, self.articles)
        )

    # Ranking and finalization

    @step
    def finished_cities(self) -> DataFrame:
        return materialize(
            importance.score_cities(self.linked_cities, self.articles, self._weights)
        )

    @step
    def moved_streets(self) -> DataFrame:
        self.prepare("finished_cities", "streets")
        return streets.reassign_borough_streets(self.streets, self.finished_cities)

    @step
    def ranked_streets(self) -> DataFrame:
        streets_with_length = self.moved_streets.withColumn(
            "length_m", geodesic_length("segments")
        )
        if self._dissolve:
            streets_with_length = dissolve_streets(self.street_members).applied_to(
                streets_with_length
            )
        return importance.score_streets(
            streets_with_length.drop("segments"), self.finished_cities, self._weights
        )

    @step
    def finished_streets(self) -> DataFrame:
        return stage_table(
            streets.enrich_streets(
                self.ranked_streets, self.street_relations, self.city_polygons
            ),
            "ranked",
        )

    @step
    def finished_buildings(self) -> DataFrame:
        if self._dissolve:
            return stage_table(
                dissolve_buildings(self.building_members).applied_to(self.buildings),
                "buildings",
            )
        return stage_table(self.buildings, "buildings")

    @step
    def surroundings(self) -> DataFrame:
        """Return all finalized objects that do not depend on streets."""
        self.prepare("finished_cities", "merged_features")
        common_cols = (*regions.OBJECT_KEY, "name", "tags", "x", "y", "way")
        area_objects = objects.from_areas(
            country=self.countries.selectExpr(*common_cols),
            state=self.states.selectExpr(*common_cols, "country_osm_id"),
            city=skew_join(
                self.finished_cities, self.city_polygons, cities.POLYGON_KEY
            ),
            postcode=self.postal_areas,
        )
        return stage_table(
            area_objects.unionByName(objects.from_features(self.merged_features)),
            "surroundings",
        )

    @step
    def street_objects(self) -> DataFrame:
        streets_with_postcodes = postcodes.with_postcodes(
            self.finished_streets, self.finished_buildings
        )
        return materialize(
            objects.from_plane(streets_with_postcodes, "street", lines="lines")
        )

    @step
    def derived_postcodes(self) -> DataFrame:
        outlines = postcodes.derive_outlines(
            self.finished_buildings, self.postal_areas, self.state_index
        )
        return materialize(objects.from_postcode_outlines(outlines))

    def dissolved_buildings(self, members: DataFrame | None = None) -> DissolveResult:
        """Return each building with its address and the union of its `members` (default: `building_members`)."""
        dissolved = dissolve_buildings(
            self.building_members if members is None else members
        )
        building_attributes = self.building_members.where(
            "osm_id = member_osm_id"
        ).drop("member_osm_id", "method", "way")
        return dissolved._replace(
            objects=dissolved.objects.join(building_attributes, regions.OBJECT_KEY)
        )

    def dissolved_streets(self, members: DataFrame | None = None) -> DissolveResult:
        """Return each street with the network of its `members` (default: `street_members`), ranked by network length."""
        dissolved, _ = run_concurrently(
            self.spark,
            [
                lambda: dissolve_streets(
                    self.street_members if members is None else members
                ),
                lambda: self.finished_cities,
            ],
        )
        street_attributes = self.street_members.where("osm_id = member_osm_id").drop(
            "member_osm_id", "way"
        )
        reassigned_streets = streets.reassign_borough_streets(
            dissolved.objects.join(street_attributes, regions.OBJECT_KEY),
            self.finished_cities,
        )
        return dissolved._replace(
            objects=importance.score_streets(
                reassigned_streets, self.finished_cities, self._weights
            )
        )

    def finish_objects(self) -> None:
        """Run all steps that precede id assignment."""
        self.prepare("finished_buildings", "finished_streets", "surroundings")

    def tables(
        self,
        id_offset: int = 0,
        run_time: datetime | None = None,
        known: ids.KnownIds | None = None,
    ) -> AddressTables:
        """Build all tables, assigning ids per country from `id_offset`. Derived postcodes get no ids.

        With `known`, objects from earlier editions keep their internal id. Ids are assigned on a
        narrow projection and joined back, so that geometry is never range-sorted.
        """
        self.finish_objects()
        if known and known.members is not None:
            known = ids.follow_members(
                known,
                union_all(
                    df.selectExpr(
                        *regions.OBJECT_KEY,
                        f"'{object_type}' AS object_type",
                        "osm_ids",
                    )
                    for object_type, df in (
                        ("street", self.finished_streets),
                        ("building", self.finished_buildings),
                    )
                ),
            )
        positions = union_all(
            [
                self.surroundings.selectExpr(*objects.POSITION_SCHEMA.names),
                objects.positions(self.finished_streets, "street"),
                objects.positions(self.finished_buildings, "building"),
            ]
        )
        (assigned_ids, final_ids), _ = run_concurrently(
            self.spark,
            [
                lambda: ids.draw(positions, id_offset, known),
                lambda: self.prepare("street_objects", "derived_postcodes"),
            ],
        )
        building_objects = objects.from_plane(
            self.finished_buildings, "building", points="points", polygons="polygons"
        )
        # Join each part separately, so that the small tables are not split into as many files as the largest.
        objects_with_ids = [
            ids.attach_ids(
                building_objects, final_ids.where("object_type = 'building'")
            ),
            ids.attach_ids(
                self.street_objects, final_ids.where("object_type = 'street'")
            ),
            ids.attach_ids(
                self.surroundings, final_ids.where(f"NOT {ids.HAS_COMPACT_ID}")
            ),
        ]
        all_objects = union_all([*objects_with_ids, self.derived_postcodes])
        timestamped_objects = all_objects.withColumn(
            "updated_at", lit(run_time or datetime.now(UTC))
        )
        return AddressTables(
            timestamped_objects,
            ids.build_registry(assigned_ids),
            ids.build_aliases(final_ids),
        )
