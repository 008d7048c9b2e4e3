"""Resample sources to target weights with entropy balancing (Hainmueller, 2012), using only DataFrame functions.

Among all sampling rates that meet each source's target word count, this picks the ones that minimize
KL divergence from sampling every document once. The rates are min(max_copies, exp(tilt * size)),
with one tilt per source, so long documents are dropped first when downsampling and repeated first
when upsampling. The tilts are solved with Newton's method on the convex dual. The gradient and
Hessian are aggregations and sources stay in a DataFrame, so the number of sources is not limited.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from placeloom.functions.sql import literal, named_struct
from placeloom.llm.frames import nest_other_columns, size_aware_join
from placeloom.llm.text import WORD_PATTERN, count_matches, text_or_empty
from placeloom.operators.numbering import with_row_number
from placeloom.operators.relational import compute_once, summarize
from placeloom.storage.scratch import stage_table

BLOCK_DOCUMENTS = 256

_MAX_NEWTON_STEPS, _RELATIVE_TOLERANCE = 100, 1e-5
# Tilts that saturate the sampling rate of every non-empty document at the maximum or at zero.
_ALL, _NOTHING = 1000.0, -1000.0


def assign_cyclic_weights(
    docs: DataFrame, weight_cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weight_cycle`, in code point order with nulls last."""
    sources = (
        docs.select(col(source_column).alias("source"))
        .distinct()
        .withColumn("corpus", lit(0))
    )
    ranked = with_row_number(sources, ["corpus"], ["source IS NULL", "source"])
    weights_sql = ", ".join(literal(float(weight)) for weight in weight_cycle)
    return ranked.selectExpr(
        "source",
        f"array({weights_sql})[(position - 1) % {len(weight_cycle)}] AS weight",
    )


@dataclass(frozen=True)
class Mixture:
    """A sampling plan that gives the number of copies of each document.

    A document's size is the word count of its full text. Documents with no words or null text get
    no copies. Null is treated as a regular value for both sources and ids. Rows with the same id,
    source and size are all counted and get the same number of copies. Other columns have no
    effect, and empty input produces empty output. The result depends on `seed`, but not on row
    order or partitioning.
    """

    sources: DataFrame
    _rounded_up: DataFrame
    _units: DataFrame
    _docs: DataFrame
    _id_column: str

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        weights: DataFrame,
        budget: float = 1.5,
        max_copies: int = 2,
        seed: int = 1,
        id_column: str = "doc_id",
        text_column: str = "text",
        source_column: str = "source",
    ) -> "Mixture":
        """Allocate `budget` times the corpus size in proportion to the `weight` of each `source` in `weights`.

        Each target is capped at `max_copies` times the source size, and the excess is redistributed by
        weight. Multiple weights for a source are summed; a source with no positive weight gets a zero target.
        """
        if budget < 0 or max_copies < 1:
            raise ValueError(
                "budget must not be negative, and max_copies must be 1 or more"
            )
        word_count = count_matches(text_or_empty(text_column), WORD_PATTERN)
        unit = struct(
            col(id_column).alias("id"),
            _source_join_key(source_column),
            word_count.alias("size"),
        )
        docs = compute_once(nest_other_columns(docs, unit=unit), "unit", col("unit"))
        units = stage_table(docs.select("unit"), "sizes")
        histogram = stage_table(
            summarize(units.select("unit.*"), ["origin", "size"], n="count(*)"),
            "size-counts",
        )
        sources = _with_targets(
            _compute_source_totals(histogram, weights), budget, max_copies
        )
        sources = _with_tilts(sources, histogram)
        return cls(
            sources,
            stage_table(_sample_extra_copies(units, sources, seed), "rounded-up"),
            units,
            docs,
            id_column,
        )

    def report(self) -> DataFrame:
        """Return each row's id, `size`, `source_size`, source `target`, words `taken`, `copies`, `rate` and `source`."""
        return self._with_copies(self._units).select(
            col("unit.id").alias(self._id_column),
            "size",
            "source_size",
            "target",
            expr("copies * size AS taken"),
            "copies",
            "rate",
            "origin.source",
        )

    def documents(self) -> DataFrame:
        """Return the resampled corpus with all input columns and one row per copy."""
        repeated = self._with_copies(self._docs).selectExpr(
            "row", "explode(array_repeat(0, CAST(copies AS INT)))"
        )
        return repeated.select("row.*")

    def _with_copies(self, df: DataFrame) -> DataFrame:
        joined = size_aware_join(
            _with_sampling_rate(df, self.sources),
            self._rounded_up.withColumn("up", lit(1)),
            ["unit"],
        )
        return joined.selectExpr("*", "floor(rate) + coalesce(up, 0) AS copies")


def _source_join_key(source_column: str) -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return struct(col(source_column).cast("string").alias("source")).alias("origin")


_SAMPLING_RATE_EXPR = "IF(size = 0, 0D, least(max_copies, exp(tilt * size)))"


def _with_sampling_rate(df: DataFrame, sources: DataFrame) -> DataFrame:
    joined = size_aware_join(
        df.select("*", "unit.origin", "unit.size"), sources, ["origin"]
    )
    return joined.selectExpr("*", f"{_SAMPLING_RATE_EXPR} AS rate")


def _compute_source_totals(histogram: DataFrame, weights: DataFrame) -> DataFrame:
    totals = summarize(
        histogram,
        ["origin"],
        n_documents="sum(n)",
        source_size="sum(n * size)",
        squares="sum(CAST(n * size AS DECIMAL(20)) * size)",
    )
    weights = summarize(
        weights.select(_source_join_key("source"), "weight"),
        ["origin"],
        weight="sum(CAST(weight AS DOUBLE))",
    )
    weighted = totals.join(weights, "origin", "left").withColumn(
        "weight", expr("greatest(weight, 0D)")
    )
    return stage_table(weighted, "sources")


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add targets by water-filling: raise the words per unit of weight until uncapped sources use up the budget."""
    level = 0.0
    capacity = f"{max_copies} * source_size"
    while True:
        allocation = f"weight * {literal(level)}"
        is_capped = f"{allocation} >= {capacity}"
        remaining_budget = f"{literal(float(budget))} * sum(source_size) - sum(IF({is_capped}, {capacity}, 0))"
        next_level = sources.selectExpr(
            f"try_divide({remaining_budget}, sum(IF({is_capped}, 0, weight)))"
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.selectExpr(
                "*",
                f"least({allocation}, {capacity}) AS target",
                f"{max_copies} AS max_copies",
            )
        level = next_level


def _with_tilts(sources: DataFrame, histogram: DataFrame) -> DataFrame:
    """Add the `tilt` at which each source's expected word count meets its target.

    The gradient of the dual is expected words minus target, and the Hessian is diagonal. Capped rates
    make the gradient non-smooth, so each tilt is bracketed, with a fallback to bisection when a Newton
    step leaves the bracket. Sums use decimals so that they do not depend on summation order.
    """
    static_columns = ["origin", "n_documents", "source_size", "target", "max_copies"]
    state = sources.selectExpr(
        "*", "ln(try_divide(target, source_size)) AS log_ratio"
    ).selectExpr(
        *static_columns,
        "least(log_ratio, 0) AS low",
        "greatest(log_ratio, 0) AS high",
        f"""CASE WHEN target = 0 THEN {literal(_NOTHING)} WHEN target >= max_copies * source_size THEN {literal(_ALL)}
            ELSE log_ratio * source_size / squares END AS tilt""",
    )
    for _ in range(_MAX_NEWTON_STEPS):
        rates = size_aware_join(histogram, state, ["origin"]).selectExpr(
            "*", f"{_SAMPLING_RATE_EXPR} AS rate"
        )
        derivatives = summarize(
            rates,
            state.columns,
            expected="DOUBLE(sum(CAST(rate * n * size AS DECIMAL(38, 9))))",
            curvature="DOUBLE(sum(CAST(IF(rate < max_copies, rate * n * size * size, 0) AS DECIMAL(38, 9))))",
        ).selectExpr(
            "*",
            f"abs(expected - target) <= greatest(0.01, {literal(_RELATIVE_TOLERANCE)} * target) AS met",
        )
        derivatives = stage_table(derivatives, "tilts")
        if derivatives.where("NOT met").count() == 0:
            return derivatives.select(*static_columns, "tilt")
        state = derivatives.selectExpr(
            *static_columns,
            "met",
            "tilt",
            "IF(expected < target, tilt, low) AS low",
            "IF(expected > target, tilt, high) AS high",
            "tilt - try_divide(expected - target, curvature) AS newton",
        ).selectExpr(
            *static_columns,
            "low",
            "high",
            "CASE WHEN met THEN tilt WHEN newton > low AND newton < high THEN newton ELSE (low + high) / 2 END AS tilt",
        )
    raise ArithmeticError(f"the tilts did not converge in {_MAX_NEWTON_STEPS} steps")


def _sample_extra_copies(units: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Return the sampling units whose fractional rate is rounded up to an extra copy.

    Each source is hash-partitioned into blocks of about `BLOCK_DOCUMENTS` to avoid skew from large
    sources. Within a block, randomized rounding runs from the longest document to the shortest and
    carries the rounding error forward. If rounding one way would make the block's target total
    unreachable, the document is rounded the other way. A block's error is therefore at most half
    its longest document, and usually less than its shortest.
    """
    fractional = _with_sampling_rate(
        summarize(units, ["unit"], n="count(*)"), sources
    ).where("rate != floor(rate)")
    bucketed = fractional.selectExpr(
        "origin",
        "unit",
        "DOUBLE(n * size) AS words",
        "(rate - floor(rate)) * words AS due",
        f"pmod(xxhash64({seed}, 0, unit), ceil(n_documents / {BLOCK_DOCUMENTS})) AS block",
        f"shiftrightunsigned(xxhash64({seed}, 1, unit), 11) / pow(2, 53) AS draw",
    )
    longest_first = "sort_array(collect_list(struct(words, draw, due, unit)), false)"
    blocks = summarize(bucketed, ["origin", "block"], docs=longest_first).selectExpr(
        "docs",
        *(
            f"aggregate(docs, 0D, (total, doc) -> total + doc.{name}) AS {name}"
            for name in ("words", "due")
        ),
    )
    # `gap` is the block's remaining word target; `due` and `words` are totals over the unprocessed documents.
    overshoot = "greatest(doc.words - rest.gap, 0)"
    shortfall = "greatest(rest.gap - rest.words + doc.words, 0)"
    is_sampled = "doc.draw * doc.words < doc.due + rest.gap - rest.due"
    remaining = {"due": "rest.due - doc.due", "words": "rest.words - doc.words"}
    initial_state = named_struct(
        gap="due", due="due", words="words", chosen="slice(docs.unit, 1, 0)"
    )
    round_up = named_struct(
        gap="rest.gap - doc.words",
        **remaining,
        chosen="array_append(rest.chosen, doc.unit)",
    )
    round_down = named_struct(gap="rest.gap", **remaining, chosen="rest.chosen")
    merge_expr = f"IF(IF({overshoot} = {shortfall}, {is_sampled}, {overshoot} < {shortfall}), {round_up}, {round_down})"
    return blocks.selectExpr(
        f"explode(aggregate(docs, {initial_state}, (rest, doc) -> {merge_expr}).chosen) AS unit"
    )
