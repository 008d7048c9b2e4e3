"""Tests for greedy matching against a sequential reference, and for member-based stable street IDs across edits."""

import random

import pytest

from placeloom import schemas
from placeloom.operators.matching import greedy_matching
from placeloom.plans.hierarchy import ids
from placeloom.plans.hierarchy.tables import AddressTables
from placeloom.plans.publishing.store import Store
from tests.brute.rows import match_greedily
from tests.compare import assert_same_rows, collect_rows
from tests.worlds import create_dataframe

PAIRS_SCHEMA = schemas.columns(
    side=schemas.INT, old=schemas.LONG, new=schemas.LONG, weight=schemas.LONG
)


@pytest.mark.parametrize("task_pairs", [100_000, 150])
def test_greedy_matching_matches_sequential_reference(spark, task_pairs):
    rng = random.Random(0)
    random_edges = {
        (0, rng.randrange(80), rng.randrange(80)): rng.randint(1, 3) for _ in range(400)
    }
    # Each edge in the chain can only be resolved after the previous one.
    chain_edges = {(1, i // 2, (i + 1) // 2): 1 for i in range(400)}
    star_edges = {(2, 0, i): i % 7 for i in range(300)}
    rows = [
        dict(zip(PAIRS_SCHEMA.names, (*pair, weight)))
        for pair, weight in (random_edges | chain_edges | star_edges).items()
    ]
    result = greedy_matching(
        create_dataframe(spark, rows, PAIRS_SCHEMA),
        ["side"],
        "old",
        "new",
        ["-weight", "old", "new"],
        task_pairs,
    )
    rows.sort(key=lambda row: (-row["weight"], row["old"], row["new"]))
    assert_same_rows(result, match_greedily(rows, ("side", "old"), ("side", "new")))


def test_split_merged_and_renumbered_streets_keep_their_ids(spark, tmp_path):
    def build_edition(
        store: Store, name: str, *members: list[int], follow_members: bool = True
    ) -> Store:
        rows = [
            {
                "country_code": "DE",
                "object_type": "street",
                "osm_id": osm_ids[0],
                "osm_ids": osm_ids,
                "lon": 0,
                "lat": 0,
            }
            for osm_ids in members
        ]
        streets = create_dataframe(spark, rows, schemas.OBJECTS)
        known_ids = store.known_ids(follow_members=follow_members)
        streets_with_ids = ids.assign_stable_ids(
            streets,
            ids.follow_members(known_ids, streets) if follow_members else known_ids,
        )
        tables = AddressTables.of(
            streets_with_ids.selectExpr(
                "* EXCEPT (internal_id)", "stable_id AS internal_id"
            )
        )
        return store.next_edition(str(tmp_path / name), tables)

    def collect_aliases(store: Store) -> dict[int, int]:
        return {
            row["osm_id"]: row["internal_id"] for row in collect_rows(store.aliases())
        }

    first = build_edition(
        Store(spark, str(tmp_path / "none")),
        "first",
        [1, 2, 3],
        [10, 11, 12],
        [20],
        [21, 22],
        [30],
    )
    edited_members = [2, 3], [10], [11, 12], [20, 21, 22]
    second = build_edition(first, "second", *edited_members)
    assert [
        tuple(row)[3:]
        for row in sorted(
            ids.build_lineage(first.objects(), second.objects()).collect()
        )
    ] == [
        ("kept", 1, 2, 2),
        ("kept", 10, 11, 2),
        ("gone", 20, None, 0),
        ("kept", 21, 20, 2),
        ("gone", 30, None, 0),
        ("new", None, 10, 0),
    ]
    assert (
        collect_aliases(second)
        == collect_aliases(build_edition(second, "same", *edited_members))
        == {2: 2, 11: 3, 20: 5, 10: 7}
    )
    assert sorted(second.registry().select("internal_id", "deleted_at").collect()) == [
        (n, None) for n in range(2, 8)
    ]
    # Road 1 reappears as a separate street and must not reclaim the ID now assigned to road 2.
    assert collect_aliases(
        build_edition(second, "third", [1], [2, 3], [30], follow_members=False)
    ) == {1: 8, 2: 2, 30: 6}
