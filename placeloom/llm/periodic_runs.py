"""Detect consecutively repeated word sequences, which are common in generated text and scraped menus.

A *run* is a maximal repetition: a span of words whose smallest period does not extend to either
neighbouring word. Runs are found by internal pattern matching. Each text is split into dyadic blocks
of 2, 4, 8, ... words. A block's occurrences in the windows to its left and right are located with
range successor queries on a wavelet tree over the suffix array. These nearby occurrences form an
arithmetic progression whose step is a candidate period, which is then extended in both directions.

The search is exhaustive: a run with four repeats of period q contains a full block of q to 2q words,
along with that block's next or previous occurrence. Words are compared exactly, not by hash.

Documents are independent, so this is a single narrow transformation, with O(n log n) time and
memory for n words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import ArrayType

from placeloom.functions.arrays import nest, make_struct_array, unnest, vectorized
from placeloom.llm.frames import nest_other_columns
from placeloom.llm.kernels.batches import iter_text_slices
from placeloom.llm.kernels.text_index import SuffixArray, WaveletTree
from placeloom.llm.text import text_or_empty
from placeloom.schemas import LONG, TEXT, columns

RUN = columns(start=LONG, length=LONG, period=LONG)
MIN_REPEATS = 4

# Small enough for the index of one slice to fit in the CPU cache.
_SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class PeriodicRunDetector:
    """Detects runs of at least `min_words` words and `min_repeats` full periods.

    Words are split on whitespace and are case-sensitive. Long texts are not truncated. Null or empty
    text has no words and no runs. Rows are processed independently, including those with null or
    duplicate ids, and empty input produces empty output.
    """

    min_words: int = 6
    min_repeats: int = MIN_REPEATS
    text_column: str = "text"

    def __post_init__(self):
        if self.min_repeats < MIN_REPEATS:
            raise ValueError(
                f"only runs of {MIN_REPEATS} periods or more are sure to hold a dyadic block"
            )

    def find(self, docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
        """Return each row's id, `n_words`, `runs` (sorted by start and period), `strongest` and `collapsed`.

        `strongest` is the run with the most repeats, taking the first on ties, or null if there are no
        runs. `collapsed` is the text with each run's words after its first period removed, and the
        remaining words joined by single spaces. Other columns are ignored.
        """
        merge_expr = "(best, run) -> IF(run.length * best.period > best.length * run.period, run, best)"
        return docs.select(
            col(id_column).alias("id"), self._scan().alias("found")
        ).select(
            col("id").alias(id_column),
            "found.n_words",
            "found.runs",
            expr(
                f"aggregate(found.runs, get(found.runs, 0), {merge_expr}) AS strongest"
            ),
            "found.collapsed",
        )

    def collapse(self, docs: DataFrame) -> DataFrame:
        """Collapse the runs in each text, preserving all rows and columns. Texts without runs are unchanged."""
        text = when(F.size("found.runs") > 0, col("found.collapsed")).otherwise(
            col("row")[self.text_column]
        )
        updated = nest_other_columns(docs, found=self._scan()).select(
            col("row").withField(self.text_column, text).alias("row")
        )
        return updated.select("row.*")

    def _scan(self) -> Column:
        return _scan_texts(
            text_or_empty(self.text_column),
            min_words=self.min_words,
            min_repeats=self.min_repeats,
        )


def _find_candidate_periods(index: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first position and step of each arithmetic progression of a block's nearby occurrences."""
    blocks = [np.empty((4, 0), dtype=np.int64)]
    for level in range(1, len(index.ranks)):
        starts = np.arange(len(index.suffixes) >> level) << level
        lo, hi = index.intervals(starts, level)
        blocks.append(
            np.stack([starts, np.full(len(starts), 1 << level), lo, hi])[:, hi - lo > 1]
        )
    start, size, lo, hi = np.concatenate(blocks, axis=1)
    tree = WaveletTree(index.suffixes)
    leftmost = tree.successor(lo, hi, np.maximum(start - size, 0))
    # The progression in the right window starts at the block itself.
    block_indices = np.concatenate(
        [np.arange(len(start)), np.flatnonzero(leftmost < start)]
    )
    anchor = np.concatenate([start, leftmost[leftmost < start]])
    step = tree.successor(lo[block_indices], hi[block_indices], anchor + 1) - anchor
    size = size[block_indices]
    # Smaller blocks handle shorter periods. Two-word blocks are the smallest, so they also handle period 1.
    in_range = (step <= size) & (step > np.where(size > 2, size // 2, 0))
    return anchor[in_range], step[in_range]


def _find_runs(word_ids: np.ndarray, min_words: int, min_repeats: int) -> np.ndarray:
    """Return the starts, periods and lengths of all runs, in that order."""
    index = SuffixArray.of(word_ids)
    anchor, period = _find_candidate_periods(index)
    start = anchor - index.agreement(anchor, anchor + period, backwards=True)
    length = anchor + period + index.agreement(anchor, anchor + period) - start
    is_run = length >= np.maximum(min_words, min_repeats * period)
    return np.unique(np.stack([start, period, length])[:, is_run], axis=1)


def _scan_slice(texts: pa.Array, min_words: int, min_repeats: int) -> pa.Array:
    words, row_indices = unnest(pc.ascii_split_whitespace(texts))
    is_word = pc.binary_length(words).to_numpy() > 0
    words, row_indices = words.filter(is_word), row_indices[is_word]
    # Give each text a disjoint range of word ids, so all texts share one index and no run crosses a text boundary.
    start, period, length = _find_runs(
        (row_indices << 32) + words.dictionary_encode().indices.to_numpy(),
        min_words,
        min_repeats,
    )
    n_opened, n_closed = (
        np.bincount(positions, minlength=len(words) + 1)
        for positions in (start + period, start + length)
    )
    keep_mask = np.cumsum(n_opened - n_closed)[:-1] == 0
    n_words, n_runs, n_kept = (
        np.bincount(rows, minlength=len(texts))
        for rows in (row_indices, row_indices[start], row_indices[keep_mask])
    )
    runs = make_struct_array(
        start=start - (np.cumsum(n_words) - n_words)[row_indices[start]],
        length=length,
        period=period,
    )
    collapsed = pc.binary_join(
        nest(words.filter(keep_mask), n_kept), pa.scalar(" ", words.type)
    )
    return make_struct_array(
        n_words=n_words, runs=nest(runs, n_runs), collapsed=collapsed
    )


@vectorized(columns(n_words=LONG, runs=ArrayType(RUN), collapsed=TEXT))
def _scan_texts(texts: pa.Array, min_words: int, min_repeats: int) -> pa.Array:
    return pa.concat_arrays(
        [
            _scan_slice(batch, min_words, min_repeats)
            for batch in iter_text_slices(texts, _SLICE_BYTES)
        ]
    )
