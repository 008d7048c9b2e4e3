"""Anomaly detection for names and addresses, based on their spatial neighbours."""

from pyspark.sql import DataFrame

from placeloom.functions.sql import literal
from placeloom.functions.text import housenumber_format
from placeloom.models import neighbourhood
from placeloom.models.name_vectors import NameEncoder
from placeloom.operators.neighbours import (
    count_within,
    haversine_distance,
    k_nearest,
    pairs_within,
)
from placeloom.operators.numbering import flag_top_percent
from placeloom.operators.relational import skew_join, summarize, top_per_key, union_all
from placeloom.plans.search.addresses import STREET_JOIN_KEY, streets_by_compact_id
from placeloom.storage.scratch import materialize

N_PEERS = 10
# Neighbourhood radii for cities and streets, and for buildings, in metres.
REGION_RADIUS_M = {"city": 50_000.0, "street": 1_000.0}
BUILDING_RADIUS_M = 100.0
# Prediction errors this many standard deviations above the mean of the control set are anomalies.
ANOMALY_DEVIATIONS = 2
# The error limit used when there are no control objects, and its weight as a prior, in objects.
DEFAULT_ERROR_LIMIT, PRIOR_OBJECTS = 0.8, 10
EXAMPLES_PER_GROUP = 1000

IS_CITY_OR_STREET = "object_type IN ('city', 'street')"
_GROUP_KEYS = ["country_code", "object_type"]


def find_nearest_peers(objects: DataFrame) -> DataFrame:
    """Find each city's and street's nearest neighbours with the same country, type and administrative level."""
    peers = k_nearest(
        objects.where(IS_CITY_OR_STREET),
        [*_GROUP_KEYS, "admin_level"],
        "internal_id",
        N_PEERS,
    )
    return peers.withColumnRenamed("peer_id", "peer_internal_id")


def select_comparable_names(objects: DataFrame) -> DataFrame:
    return objects.where(f"{IS_CITY_OR_STREET} AND name IS NOT NULL").select(
        "internal_id", *_GROUP_KEYS, "name"
    )


def build_peer_name_pairs(objects: DataFrame) -> DataFrame:
    """Return one row per named object and named peer, with `name` and `peer_name`."""
    named_objects = select_comparable_names(objects)
    peer_names = named_objects.selectExpr(
        "internal_id AS peer_internal_id", "name AS peer_name"
    )
    peers = skew_join(
        find_nearest_peers(objects), peer_names, ["peer_internal_id"], "inner"
    )
    return peers.select("internal_id", "peer_name").join(named_objects, "internal_id")


def compute_anomaly_scores(peers: DataFrame, encoder: NameEncoder) -> DataFrame:
    """Compute each object's `anomaly_score`: 1 minus the mean cosine similarity to its peers' names."""
    similarities = peers.withColumn(
        "similarity", encoder.similarity("name", "peer_name")
    )
    # Decimal sums do not depend on row order, so identical neighbourhoods get identical scores.
    mean_similarity = (
        "CAST(sum(CAST(similarity AS DECIMAL(14, 12))) AS DOUBLE) / count(*)"
    )
    return summarize(
        similarities,
        ["internal_id", *_GROUP_KEYS],
        n_peers="CAST(count(*) AS INT)",
        anomaly_score=f"1 - {mean_similarity}",
    )


def detect_name_outliers(peers: DataFrame, encoder: NameEncoder) -> DataFrame:
    """Run `compute_anomaly_scores` and mark the top percent of each country and type as `flagged`."""
    return flag_top_percent(
        materialize(compute_anomaly_scores(peers, encoder)),
        _GROUP_KEYS,
        "anomaly_score",
        "internal_id",
    )


def build_outlier_findings(scored: DataFrame) -> DataFrame:
    """Convert the `flagged` rows of scored names to findings for the flags table."""
    return scored.where("flagged").selectExpr(
        "internal_id",
        *_GROUP_KEYS,
        "'name_vectors' AS source",
        "'name_outlier' AS flag_type",
        "CAST(NULL AS STRING) AS old_value",
        "format_string('%.3f', anomaly_score) AS new_value",
    )


def _build_neighbour_edges(
    centres: DataFrame, objects: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build an edge from each centre to every other object of its country and type within `REGION_RADIUS_M`."""
    queries = centres.select("internal_id", *_GROUP_KEYS, "lon", "lat")
    targets = objects.selectExpr(
        *_GROUP_KEYS,
        "internal_id AS neighbour_internal_id",
        "lon",
        "lat",
        *extra_columns,
    )
    pairs = union_all(
        pairs_within(
            queries.where(f"object_type = '{object_type}'"),
            targets.where(f"object_type = '{object_type}'"),
            _GROUP_KEYS,
            radius_m,
        )
        for object_type, radius_m in REGION_RADIUS_M.items()
    )
    return pairs.where("internal_id != neighbour_internal_id").drop(
        "object_type", "lon", "lat"
    )


def neighbour_edges(centres: DataFrame, objects: DataFrame) -> DataFrame:
    """Return the centres' neighbour edges: both ids, `distance_m`, and whether the target is a centre (`to_centre`)."""
    with_centre_flag = objects.where(IS_CITY_OR_STREET).join(
        centres.selectExpr("internal_id", "true AS is_centre"), "internal_id", "left"
    )
    return _build_neighbour_edges(
        centres, with_centre_flag, "is_centre IS NOT NULL AS to_centre"
    )


def detect_regional_anomalies(
    centres: DataFrame,
    objects: DataFrame,
    encoder: NameEncoder,
    n_examples: int = EXAMPLES_PER_GROUP,
) -> DataFrame:
    """Predict each centre's name vector from its neighbours, and return `prediction_error` and `is_anomaly`.

    Centres are suspected anomalies, so they are not used as training examples. Up to `n_examples` other
    objects per country and type are sampled by hash. Half fit the model, and the errors of the held-out
    control half set the `error_limit`. Neighbours are looked up only for the sample and the centres, but
    are not themselves sampled. The error is null for a centre with no name or no named neighbours.
    """
    named_objects = objects.where(f"{IS_CITY_OR_STREET} AND name IS NOT NULL")
    points = named_objects.select("internal_id", *_GROUP_KEYS, "name", "lon", "lat")
    centre_points, other_points = (
        points.join(centres, "internal_id", how) for how in ("left_semi", "left_anti")
    )
    examples = top_per_key(
        other_points, _GROUP_KEYS, ["xxhash64(internal_id)"], n_examples, "nth"
    )
    nodes = materialize(
        centre_points.selectExpr("*", "'centre' AS role").unionByName(
            examples.selectExpr(
                "* EXCEPT (nth)", "IF(nth % 2 = 1, 'training', 'control') AS role"
            )
        )
    )
    contexts = materialize(
        neighbourhood.mean_vectors(
            _build_neighbour_edges(nodes, named_objects, "name"), encoder
        ).join(nodes, "internal_id")
    )
    correction = neighbourhood.fit(contexts.where("role = 'training'"), encoder)
    errors = materialize(
        neighbourhood.prediction_errors(
            contexts.where("role != 'training'"), encoder, correction
        ).drop("context")
    )
    empirical_limit = (
        f"avg(prediction_error) + {ANOMALY_DEVIATIONS} * stddev(prediction_error)"
    )
    default_limit = literal(DEFAULT_ERROR_LIMIT)
    smoothed_limit = f"(count(*) * ({empirical_limit}) + {PRIOR_OBJECTS} * {default_limit}) / (count(*) + {PRIOR_OBJECTS})"
    # Small enough to broadcast: two rows per country code.
    limits = summarize(
        errors.where("role = 'control'"),
        _GROUP_KEYS,
        fitted=f"round({smoothed_limit}, 9)",
    ).hint("broadcast")
    centre_errors = centres.join(
        errors.select("internal_id", "n_neighbours", "prediction_error"),
        "internal_id",
        "left",
    )
    return centre_errors.join(limits, _GROUP_KEYS, "left").selectExpr(
        "internal_id",
        *_GROUP_KEYS,
        "name",
        "coalesce(n_neighbours, 0) AS n_neighbours",
        "prediction_error",
        f"coalesce(fitted, {default_limit}) AS error_limit",
        "coalesce(prediction_error > error_limit, false) AS is_anomaly",
    )


def build_address_features(objects: DataFrame) -> DataFrame:
    """Compute each building's house number format, distance to its street, street name length and neighbour count."""
    buildings = objects.where("object_type = 'building'").select(
        "internal_id", *STREET_JOIN_KEY, "housenumber", "lon", "lat"
    )
    streets = streets_by_compact_id(
        objects,
        "length(name) AS street_name_length",
        "lon AS street_lon",
        "lat AS street_lat",
    )
    return skew_join(
        count_within(buildings, ["country_code"], BUILDING_RADIUS_M),
        streets,
        STREET_JOIN_KEY,
    ).selectExpr(
        "internal_id",
        "country_code",
        f"{housenumber_format('housenumber')} AS number_format",
        f"{haversine_distance('lon', 'lat', 'street_lon', 'street_lat')} AS street_distance_m",
        "street_name_length",
        "n_neighbours",
    )
