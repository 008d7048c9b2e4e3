"""Filter an extract to the elements and tags needed for addresses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from placeloom.functions.sql import literal, one_of
from placeloom.operators.graph import find_reachable_nodes
from placeloom.plans.importing.mapping_file import ADDRESS_RULES
from placeloom.plans.importing.rules import POLYGON_RELATION, Keep
from placeloom.sources.tables import Elements
from placeloom.storage.scratch import materialize


def matches(kind: str, rules: Sequence[Keep] = ADDRESS_RULES.keep) -> str:
    """Build a SQL predicate that tests whether a node's, way's or relation's own tags match a keep rule."""
    conditions = [rule.tagged.condition() for rule in rules if kind in rule.kinds]
    if kind == "relation":
        conditions += [
            f"({POLYGON_RELATION.condition()} AND {rule.tagged.condition()})"
            for rule in rules
            if "area" in rule.kinds
        ]
    return "(" + " OR ".join(conditions or ["false"]) + ")"


def _explode_members(relations_df: DataFrame, kind: str) -> DataFrame:
    members_df = relations_df.selectExpr(
        "country_code", "relation_id", "inline(members)"
    )
    return members_df.where(f"kind = '{kind}'").select(
        "country_code", "relation_id", "ref_id"
    )


def filter_elements(
    elements: Elements, rules: Sequence[Keep] = ADDRESS_RULES.keep
) -> Elements:
    """Return the matching elements and everything they reference transitively, deduplicated."""

    def keep_required(df: DataFrame, kind: str, refs_df: DataFrame) -> DataFrame:
        flags_df = (
            refs_df.selectExpr(f"ref_id AS {kind}_id", "country_code")
            .distinct()
            .selectExpr("*", "true AS wanted")
        )
        flagged_df = df.join(flags_df, [f"{kind}_id", "country_code"], "left")
        return flagged_df.where(f"wanted OR {matches(kind, rules)}").selectExpr(
            *df.columns
        )

    edges_df = _explode_members(elements.relations, "relation").selectExpr(
        "country_code", "relation_id AS a", "ref_id AS b"
    )
    roots_df = elements.relations.where(matches("relation", rules)).selectExpr(
        "country_code", "relation_id AS node"
    )
    reachable_df = find_reachable_nodes(
        edges_df.distinct(), roots_df, ["country_code"]
    ).withColumnRenamed("node", "ref_id")
    distinct_elements = elements.distinct()
    relations_df = materialize(
        keep_required(distinct_elements.relations, "relation", reachable_df)
    )
    ways_df = materialize(
        keep_required(
            distinct_elements.ways, "way", _explode_members(relations_df, "way")
        )
    )
    node_refs_df = ways_df.selectExpr(
        "country_code", "explode(refs) AS ref_id"
    ).unionByName(_explode_members(relations_df, "node").drop("relation_id"))
    return Elements(
        keep_required(distinct_elements.nodes, "node", node_refs_df),
        ways_df,
        relations_df,
    )


def remaining_tags(drop_patterns: Sequence[str] = ADDRESS_RULES.dropped_tags) -> str:
    """Build a SQL expression that removes keys matching `drop_patterns` from `tags`."""
    exact_match = one_of(
        "key", [pattern for pattern in drop_patterns if not pattern.endswith("*")]
    )
    prefix_matches = [
        f"startswith(key, {literal(pattern[:-1])})"
        for pattern in drop_patterns
        if pattern.endswith("*")
    ]
    return f"map_filter(tags, (key, value) -> NOT ({' OR '.join([exact_match, *prefix_matches])}))"


def drop_rejected_tags(
    df: DataFrame, drop_patterns: Sequence[str] = ADDRESS_RULES.dropped_tags
) -> DataFrame:
    return df.selectExpr("* EXCEPT (tags)", f"{remaining_tags(drop_patterns)} AS tags")
