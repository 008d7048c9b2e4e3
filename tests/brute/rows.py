"""Helpers for in-memory tables represented as lists of dictionaries."""

import re
from collections import defaultdict
from functools import cache

import pyarrow.parquet as pq

TYPE_ORDER = [
    "street",
    "building",
    "city",
    "state",
    "country",
    "natural_feature",
    "postcode",
]


@cache
def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist(maps_as_pydicts="strict")


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[
            tuple(row[key] for key in keys) if len(keys) > 1 else row[keys[0]]
        ].append(row)
    return groups


def deduplicate_rows(rows, *keys):
    return [group[0] for group in group_rows(rows, *keys).values()]


def where(rows, **filters):
    """Return the rows matching all column filters, each a single value or a tuple of allowed values."""
    allowed_values = {
        column: values if isinstance(values, tuple) else (values,)
        for column, values in filters.items()
    }
    return [
        row
        for row in rows
        if all(row[column] in values for column, values in allowed_values.items())
    ]


def first(rows, *sort_keys):
    return min(rows, key=lambda row: [row[key] for key in sort_keys], default={})


def match_greedily(pairs, *endpoint_keys):
    """Greedily select pairs whose endpoints are both unmatched. Each endpoint is identified by a tuple of columns."""
    matched_endpoints, matches = set(), []
    for pair in pairs:
        endpoints = {
            (key_cols, *(pair[column] for column in key_cols))
            for key_cols in endpoint_keys
        }
        if not endpoints & matched_endpoints:
            matched_endpoints |= endpoints
            matches.append(pair)
    return matches


def words(text):
    return tuple(text.split())


def as_integer(text):
    return int(text) if re.fullmatch("[0-9]{1,9}", text or "") else None


def divergence(a, b):
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b, 1):
            costs.append(
                min(
                    prev_costs[j] + 1,
                    costs[-1] + 1,
                    prev_costs[j - 1] + (char_a != char_b),
                )
            )
    return costs[-1] / max(len(a), len(b), 1)
