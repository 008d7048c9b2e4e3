"""Near-duplicate detection by circulant MinHash, banding and exact Jaccard similarity.

The groups are those that comparing every two documents of each band bucket would give, but no
bucket is ever expanded into its pairs, and none is capped:

1. Documents with equal shingle sets become one node.
2. Each node of a bucket is compared with the bucket's first node. That joins nearly all groups.
3. In buckets that still hold several groups, a node goes on only if enough of its shingles occur
   in other groups. That clears documents which merely share a passage, in linear time.
4. The remaining nodes are pooled by their buckets. A large pool, as of pages from one template, is
   broken up by the exact `prefix_filter`.
5. Pools are compared in tiles of bounded size, which return spanning links only. The largest group
   of a pool is never compared with itself.
"""

from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    col,
    monotonically_increasing_id,
    size,
)
from pyspark.sql.types import ArrayType, BinaryType

from placeloom.functions.arrays import (
    expand_ranges,
    nest,
    make_struct_array,
    unnest,
    value_numbers,
    vectorized,
)
from placeloom.llm import prefix_filter
from placeloom.llm.frames import size_aware_join, row_key, exclude_rows
from placeloom.llm.kernels.batches import iter_text_slices
from placeloom.llm.kernels.minhash import CirculantMinHash, band_keys, shingle_sets
from placeloom.llm.text import text_or_empty
from placeloom.operators.graph import connected_components
from placeloom.operators.relational import skew_join, summarize
from placeloom.schemas import LONG, columns
from placeloom.storage.scratch import stage_table

# A node counts as this many shingles more than it has, which also bounds the nodes of a block.
_NODE_WEIGHT = 20
# A large group with few outsiders is cheap to spread, so its blocks shrink with them, down to this share.
_MIN_CORE_BLOCK_FRACTION = 0.1


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Links documents whose sets of `shingle_words` words have a Jaccard similarity of `min_percent` or more.

    Words are lower-cased in A-Z, and shingles are compared by 64-bit hashes. There are as many
    bands of `band_rows` coordinates as it takes for a pair right at the threshold to be overlooked
    with probability `miss_rate` at most. `block_shingles` sizes tiles and does not affect results.
    """

    shingle_words: int = 5
    min_percent: int = 80
    band_rows: int = 6
    miss_rate: float = 1e-6
    seed: int = 1
    block_shingles: int = 200_000

    def __post_init__(self):
        if not (
            0 < self.min_percent <= 100
            and 0 < self.miss_rate < 1
            and min(self.shingle_words, self.band_rows) > 0
        ):
            raise ValueError(f"parameters out of range: {self}")

    @property
    def n_bands(self) -> int:
        band_misses = 1 - (self.min_percent / 100) ** self.band_rows
        return ceil(log(self.miss_rate) / log(band_misses)) if band_misses else 1

    def label(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Per row: its id, `n_shingles`, `component_id` (the least id that links lead to) and `kept`.

        A text with fewer words than a shingle is one shingle; long texts are read whole. A row
        with a null text, no words or a null id is linked with nothing and kept. Each row is judged
        by its own text, so repeated rows get the same result. Other columns are ignored, and no
        rows give no rows.
        """
        labelled = self._label(docs, id_column, text_column)
        return labelled.select(
            col("key.id").alias(id_column), "n_shingles", "component_id", "kept"
        )

    def drop(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """The rows that `label` keeps, with all their columns."""
        return exclude_rows(
            docs,
            self._label(docs, id_column, text_column).where("NOT kept"),
            id_column,
            text_column,
        )

    def _label(self, docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
        texts = docs.select(
            row_key(id_column, text_column).alias("key"),
            text_or_empty(text_column).alias("text"),
        )
        sketches = stage_table(
            texts.select(
                "key", _sketch("text", settings=self).alias("sketch")
            ).selectExpr(
                "key",
                "sketch.n_shingles",
                "sketch.buckets",
                "IF(key.id IS NOT NULL AND sketch.n_shingles > 0, sketch.digest, NULL) AS digest",
            ),
            "sketches",
        )
        distinct = summarize(
            sketches.dropna(subset="digest"),
            ["digest"],
            key="min(key)",
            buckets="first(buckets)",
        )
        nodes = stage_table(
            distinct.withColumn("node", monotonically_increasing_id()), "nodes"
        )
        linked = stage_table(
            size_aware_join(
                nodes.drop("buckets"), self._components(nodes, texts), ["node"], "inner"
            ),
            "linked",
        )
        leaders = skew_join(
            linked,
            summarize(linked, ["component"], leader="min(key.id)"),
            ["component"],
        )
        by_digest = summarize(
            nodes.selectExpr("digest", "key.id AS leader").unionByName(
                leaders.select("digest", "leader")
            ),
            ["digest"],
            leader="min(leader)",
        )
        return skew_join(sketches.drop("buckets"), by_digest, ["digest"]).selectExpr(
            "key",
            "n_shingles",
            "coalesce(leader, key.id) AS component_id",
            "component_id <=> key.id AS kept",
        )

    def _components(self, nodes: DataFrame, texts: DataFrame) -> DataFrame:
        """The `component` of every `node` that has a link."""
        banded = nodes.selectExpr("node", "explode(buckets) AS bucket")
        shared = stage_table(
            summarize(banded, ["bucket"], pivot="min(node)", n="count(*)").where(
                "n > 1"
            ),
            "buckets",
        )
        members = stage_table(
            size_aware_join(banded, shared, ["bucket"], "inner").where("node != pivot"),
            "members",
        )
        pairs = stage_table(
            members.selectExpr("pivot AS a", "node AS b").distinct(), "pairs"
        )
        candidates = nodes.join(
            pairs.selectExpr("explode(array(a, b)) AS node").distinct(), "node"
        )
        sets = self._full_sets(
            stage_table(candidates.select("node", "key"), "candidates"), texts
        )
        links = stage_table(self._confirmed(pairs, sets), "links")
        components = _materialize_components(links)
        others = size_aware_join(
            members.where("n > 2"), components, ["node"]
        ).selectExpr("bucket", "node", "coalesce(component, node) AS component")
        more_links = self._links_between_components(
            _filter_multi_component_buckets(others), sets
        )
        return (
            components
            if more_links is None
            else _materialize_components(links.unionByName(more_links))
        )

    def _full_sets(self, candidates: DataFrame, texts: DataFrame) -> DataFrame:
        """Shingle the candidates again, which costs less than storing the sets of all documents."""
        found = (
            size_aware_join(texts, candidates, ["key"], "inner")
            .select("node", "text")
            .dropDuplicates(["node"])
        )
        return stage_table(
            found.select("node", _shingles("text", settings=self).alias("shingles")),
            "sets",
        )

    def _confirmed(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        # The pivot's set is joined last, so that its many copies never cross a shuffle.
        for end in "ba":
            pairs = skew_join(
                pairs,
                sets.selectExpr(f"node AS {end}", f"shingles AS set_{end}"),
                [end],
                "inner",
            )
        common = size(array_intersect("set_a", "set_b")).cast("long")
        return pairs.where(
            self.is_similar(common, size("set_a").cast("long") + size("set_b"))
        ).select("a", "b")

    def is_similar[Counts](self, common: Counts, both_sizes: Counts) -> Counts:
        """The threshold in integer arithmetic, for columns and arrays alike."""
        return 100 * common >= self.min_percent * (both_sizes - common)

    def _links_between_components(
        self, mixed: DataFrame, sets: DataFrame
    ) -> DataFrame | None:
        if mixed.isEmpty():
            return None
        contenders = self._contenders(
            stage_table(mixed.select("node", "component").distinct(), "undecided"), sets
        )
        mixed = _filter_multi_component_buckets(
            size_aware_join(
                mixed.drop("pivot"), contenders.select("node"), ["node"], "left_semi"
            )
        )
        if mixed.isEmpty():
            return None
        # Overlapping buckets are pooled, or a node's set would travel once for each of its bands.
        pools = _materialize_components(
            stage_table(
                mixed.selectExpr("pivot AS a", "node AS b").distinct(), "pooled"
            )
        )
        pooled = size_aware_join(
            contenders, pools.withColumnRenamed("component", "pool"), ["node"], "inner"
        )
        tiles = self._tiled(pooled).groupBy("pool", "low_block", "high_block")
        return stage_table(
            tiles.applyInArrow(
                lambda tile: _find_spanning_edges(tile, self), "a long, b long"
            ),
            "links",
        )

    def _contenders(self, undecided: DataFrame, sets: DataFrame) -> DataFrame:
        """The nodes that share enough with other components to be linked to one, with just those shingles."""
        postings = (
            size_aware_join(sets, undecided, ["node"], "inner")
            .selectExpr(
                "node",
                "component",
                "CAST(size(shingles) AS BIGINT) AS n_shingles",
                "shingles",
            )
            .selectExpr(
                "node", "component", "n_shingles", "explode(shingles) AS shingle"
            )
        )
        spread = summarize(
            postings, ["shingle"], is_shared="min(component) != max(component)"
        )
        shared = stage_table(
            spread.where("is_shared").select("shingle"), "shared-shingles"
        )
        reduced = summarize(
            size_aware_join(postings, shared, ["shingle"], "left_semi"),
            ["node", "component", "n_shingles"],
            shingles="collect_list(shingle)",
        )
        return stage_table(
            reduced.where(f"100L * size(shingles) >= {self.min_percent} * n_shingles"),
            "contenders",
        )

    def _tiled(self, pooled: DataFrame) -> DataFrame:
        """Copy each node to the tiles of its block. Pools whose blocks would pair up are broken up first."""
        layout = self._layout(pooled)
        tiles = _assign_tiles(
            prefix_filter.passthrough_pools(pooled), layout.where("n_rest <= 1")
        )
        if (large := layout.where("n_rest > 1").select("pool")).isEmpty():
            return tiles
        large = size_aware_join(pooled, large, ["pool"], "left_semi")
        smaller = prefix_filter.split_pools(
            large, self.min_percent, self.block_shingles
        )
        return tiles.unionByName(_assign_tiles(smaller, self._layout(smaller)))

    def _layout(self, pooled: DataFrame) -> DataFrame:
        """How many blocks each pool needs for its largest component, the `core`, and for the rest."""
        weights = summarize(
            pooled,
            ["pool", "component"],
            weight=f"sum(size(shingles) + {_NODE_WEIGHT})",
        )
        parts = summarize(
            weights,
            ["pool"],
            top="max(struct(weight, component))",
            rest="sum(weight) - max(weight)",
        )
        layout = parts.where("rest > 0").selectExpr(
            "pool",
            "top.component AS core",
            f"ceil(rest / {self.block_shingles}) AS n_rest",
            f"ceil(top.weight / greatest(rest / n_rest, {_MIN_CORE_BLOCK_FRACTION * self.block_shingles})) AS n_core",
        )
        return stage_table(layout, "tiling")


def _assign_tiles(pooled: DataFrame, layout: DataFrame) -> DataFrame:
    return (
        size_aware_join(pooled, layout, ["pool"], "inner")
        .selectExpr(
            "pool",
            "component",
            "n_shingles",
            "shingles",
            "n_elided",
            "slack",
            "IF(component = core, n_rest + pmod(xxhash64(node), n_core), pmod(xxhash64(node), n_rest)) AS block",
            "explode(sequence(0, n_rest - 1 + IF(component = core, 0, n_core))) AS partner",
        )
        .selectExpr(
            "*",
            "least(block, partner) AS low_block",
            "greatest(block, partner) AS high_block",
        )
    )


def _materialize_components(links: DataFrame) -> DataFrame:
    return stage_table(connected_components(links, []), "components")


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """The members of buckets that hold more than one component, with their bucket's first node as `pivot`."""
    buckets = summarize(
        members,
        ["bucket"],
        pivot="min(node)",
        is_mixed="min(component) != max(component)",
    )
    return stage_table(
        skew_join(
            members, buckets.where("is_mixed").drop("is_mixed"), ["bucket"], "inner"
        ),
        "mixed",
    )


@vectorized(columns(n_shingles=LONG, digest=BinaryType(), buckets=ArrayType(LONG)))
def _sketch(texts: pa.Array, settings: NearDuplicateDetector) -> pa.Array:
    minhash = CirculantMinHash(settings.n_bands * settings.band_rows, settings.seed)

    def of_slice(part: pa.Array) -> pa.Array:
        sets = shingle_sets(part, settings.shingle_words)
        keys = band_keys(
            np.array([minhash.signature(shingles) for shingles in sets]),
            settings.n_bands,
        )
        return make_struct_array(
            n_shingles=np.array([len(shingles) for shingles in sets]),
            digest=pa.array(
                [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]
            ),
            buckets=nest(keys.ravel(), np.full(len(sets), settings.n_bands)),
        )

    return pa.concat_arrays([of_slice(part) for part in iter_text_slices(texts)])


@vectorized(ArrayType(LONG))
def _shingles(texts: pa.Array, settings: NearDuplicateDetector) -> pa.Array:
    sets = [
        shingles
        for part in iter_text_slices(texts)
        for shingles in shingle_sets(part, settings.shingle_words)
    ]
    return pa.array(sets, pa.list_(pa.int64()))


def _find_spanning_edges(tile: pa.Table, settings: NearDuplicateDetector) -> pa.Table:
    """Links that each join two components of a tile.

    Every pair that the tile answers for has a node in its lower block, and one with slack of its own.
    Those of which there are fewer are compared with all others.
    """
    shingles, owner = unnest(tile["shingles"].combine_chunks())
    shingles = value_numbers(shingles)
    bounds = np.searchsorted(owner, np.arange(len(tile) + 1))
    holders = owner[np.argsort(shingles)]
    first_holder = np.r_[0, np.cumsum(np.bincount(shingles))]
    n_shingles, n_elided, slack, block, low_block = (
        tile[name].to_numpy()
        for name in ("n_shingles", "n_elided", "slack", "block", "low_block")
    )
    component = tile["component"].to_numpy().copy()
    links = []
    for node in min(
        np.flatnonzero(block == low_block), np.flatnonzero(slack >= 0), key=len
    ):
        own = shingles[bounds[node] : bounds[node + 1]]
        sharers = holders[expand_ranges(first_holder[own], first_holder[own + 1])[1]]
        common = (
            np.bincount(sharers, minlength=len(tile)) + (n_elided + n_elided[node]) // 2
        )
        similar = settings.is_similar(common, n_shingles + n_shingles[node])
        if len(joined := component[similar & (component != component[node])]):
            links += [(component[node], other) for other in np.unique(joined)]
            component[np.isin(component, joined)] = component[node]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})
