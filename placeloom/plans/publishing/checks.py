"""Checks that run before a dump replaces a country's stored rows."""

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from placeloom import countries
from placeloom.functions.sql import literal, one_of
from placeloom.operators.relational import summarize, union_all
from placeloom.plans.publishing.dumps import Dump
from placeloom.plans.publishing.merge import BULK_TYPES, filter_by_id_ranges
from placeloom.plans.publishing.store import Store
from placeloom.plans.validation import names
from placeloom.plans.validation.flags import FINDING_COLUMNS, FlagTable
from placeloom.session import run_concurrently

log = logging.getLogger(__name__)


class KeyConflicts(NamedTuple):
    """Counts of a dump's objects with conflicting internal ids and with missing or duplicate compact ids."""

    n_id_clashes: int = 0
    n_bad_compact_ids: int = 0


class DumpRejectedError(ValueError):
    """Raised when key conflicts prevent dumps from being restored. `clashes` holds the counts by country."""

    def __init__(self, conflicts: dict[str, KeyConflicts]):
        self.clashes = conflicts
        super().__init__(
            "; ".join(
                f"refused {code}: {counts.n_id_clashes} internal ids belong to other stored objects, "
                f"and {counts.n_bad_compact_ids} compact ids are missing or taken"
                for code, counts in conflicts.items()
            )
        )


@dataclass(frozen=True)
class Checks:
    """Pre-restore checks. `keys` rejects dumps with id conflicts. `validate` assigns each object a status
    from the name rules. `flags` records name changes and, with `validate`, mismatches against `wiki`
    or `gazetteer`. Neither statuses nor flags block an object from being published.
    `ids_follow_members` allows a street or building to keep its id when its `osm_id` changes.
    """

    keys: bool = False
    validate: bool = False
    flags: FlagTable | None = None
    wiki: DataFrame | None = None
    gazetteer: DataFrame | None = None
    ids_follow_members: bool = False

    def admit(self, store: Store, dump: Dump, run_id: str) -> None:
        """Raise `DumpRejectedError` or append the dump's flags. The country's stored rows must still be intact."""
        if self.keys and any(
            conflicts := count_key_conflicts(store, dump, self.ids_follow_members)
        ):
            error = DumpRejectedError({dump.code: conflicts})
            log.warning("%s", error)
            raise error
        if self.flags:
            findings = [
                names.compare_names(
                    countries.only(store.objects(), dump.code), dump.objects(), "full"
                )
            ]
            findings += (
                names.find_external_mismatches(
                    dump.objects(), self.wiki, self.gazetteer
                )
                if self.validate
                else []
            )
            self.flags.append(
                union_all(
                    df.select(*FINDING_COLUMNS, "object_type", "osm_id")
                    for df in findings
                ),
                run_id,
            )


def count_key_conflicts(
    store: Store, dump: Dump, ids_follow_members: bool = False
) -> KeyConflicts:
    """Count objects whose internal id belongs to a different stored object, and streets and buildings
    whose compact id is null or shared with another object of the same type in the dump or another country.
    """

    def count_internal_id_conflicts() -> int:
        osm_id_may_change = one_of(
            "object_type", BULK_TYPES if ids_follow_members else ()
        )
        incoming_df = dump.objects()
        identity_expr = (
            f"struct(country_code, object_type, IF({osm_id_may_change}, NULL, osm_id))"
        )
        stored_df = filter_by_id_ranges(store.objects(), incoming_df).selectExpr(
            "internal_id AS taken", f"{identity_expr} AS holder"
        )
        incoming_ids_df = incoming_df.selectExpr(
            "internal_id", f"{identity_expr} AS claimant"
        )
        return incoming_ids_df.join(
            stored_df, expr("internal_id = taken AND claimant != holder"), "left_semi"
        ).count()

    def count_invalid_compact_ids() -> int:
        incoming_df = dump.objects(BULK_TYPES)
        key_columns = ["compact_id", "object_type"]
        other_countries_df = store.objects(BULK_TYPES).where(
            f"country_code != {literal(dump.code)}"
        )
        compact_ids_df = incoming_df.selectExpr(
            *key_columns, "true AS is_offered"
        ).unionByName(
            filter_by_id_ranges(
                other_countries_df, incoming_df, "compact_id"
            ).selectExpr(*key_columns, "false AS is_offered")
        )
        counts_df = summarize(
            compact_ids_df, key_columns, n="count(*)", n_offered="count_if(is_offered)"
        )
        return (
            counts_df.where("n > 1 OR compact_id IS NULL")
            .selectExpr("coalesce(sum(n_offered), 0)")
            .first()[0]
        )

    return KeyConflicts(
        *run_concurrently(
            store.spark, [count_internal_id_conflicts, count_invalid_compact_ids]
        )
    )
