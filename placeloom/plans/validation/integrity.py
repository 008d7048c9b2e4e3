"""Checks for uniqueness, not-null and foreign key constraints, which file storage does not enforce."""

from pyspark.sql import DataFrame

from placeloom.functions.sql import literal, named_struct
from placeloom.operators.relational import skew_join, summarize
from placeloom.plans.hierarchy.ids import HAS_COMPACT_ID

# Maps the role of each parent column (`<role>_osm_id`) to the object type it references.
PARENT_TYPES = {
    "country": "country",
    "state": "state",
    "city": "city",
    "county": "city",
    "district": "city",
}
MISSING_VALUE_CHECKS = {
    "missing_compact_id": f"{HAS_COMPACT_ID} AND compact_id IS NULL",
    "missing_name": "object_type = 'street' AND name IS NULL",
    "missing_postcode": "object_type = 'postcode' AND postcode IS NULL",
    "unknown_street": "object_type = 'building' AND street_id IS NULL",
}


def find_violations(objects: DataFrame) -> DataFrame:
    """Return one row per object and `violation`. All lookups are scoped to the object's country."""
    object_columns = ["internal_id", "country_code", "object_type"]
    join_keys = ["key", "target_type", "country_code"]

    def build_check(violation: str, condition: str, target_type: str, key: str) -> str:
        return named_struct(
            violation=literal(violation),
            target_type=target_type,
            key=f"IF({condition}, {key}, NULL)",
        )

    checks = [
        build_check("repeated_compact_id", HAS_COMPACT_ID, "object_type", "compact_id"),
        build_check(
            "unknown_street", "object_type = 'building'", "'street'", "street_id"
        ),
        *(
            build_check(
                f"unknown_{role}", "true", literal(parent_type), f"{role}_osm_id"
            )
            for role, parent_type in PARENT_TYPES.items()
        ),
    ]
    keys = objects.selectExpr(
        "country_code",
        "object_type AS target_type",
        f"IF({HAS_COMPACT_ID}, compact_id, osm_id) AS key",
    )
    lookups = objects.selectExpr(
        *object_columns, f"inline(array({', '.join(checks)}))"
    ).where("key IS NOT NULL")
    key_violations = skew_join(
        lookups, summarize(keys, join_keys, bearers="count(*)"), join_keys
    ).where("IF(violation = 'repeated_compact_id', bearers > 1, bearers IS NULL)")
    null_checks = ", ".join(
        f"IF({condition}, '{violation}', NULL)"
        for violation, condition in MISSING_VALUE_CHECKS.items()
    )
    null_violations = objects.selectExpr(
        *object_columns, f"explode(array({null_checks})) AS violation"
    ).where("violation IS NOT NULL")
    return (
        key_violations.select(*null_violations.columns)
        .unionByName(null_violations)
        .select("internal_id", "violation", *object_columns[1:])
    )
