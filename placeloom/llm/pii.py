"""Detect and redact personally identifiable information (PII) using weak supervision.

Well-formed emails, IP addresses, card numbers and international phone numbers are always reported.
For names, addresses, secrets and other kinds with no deterministic pattern, regex, gazetteer and
context labelers vote on candidate spans. Labeler accuracies are estimated by expectation-maximisation
over all votes and abstentions in the corpus. The resulting soft labels train a span classifier, which
is initialized from the weighted votes and also learns word shape and context features that the
labelers do not cover. For span types not seen in the corpus, it falls back to the weighted votes.
"""

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from placeloom.functions.arrays import vectorized
from placeloom.llm.kernels import pii_labelers
from placeloom.llm.kernels.pii_labelers import (
    GAZETTEER,
    Candidate,
    Gazetteer,
    Span,
    candidates,
    find_deterministic_spans,
)
from placeloom.llm.label_model import YES, LabelerAccuracy, LabelModel
from placeloom.llm.logistic import fit_logistic, logit, sigmoid
from placeloom.llm.text import text_or_empty
from placeloom.operators.relational import top_per_key
from placeloom.schemas import DOUBLE, INT, TEXT, columns
from placeloom.storage.scratch import stage_table

N_FEATURES = 1024
EXAMPLES_PER_KIND = 1000
# Capped because every task holds the gazetteer in memory.
MAX_GAZETTEER_WORDS = 1_000_000
ASSUMED_ACCURACY = LabelerAccuracy(on_yes=0.85, on_no=0.85)

# Soft label for candidates with no positive vote.
_UNSUPPORTED_PROBABILITY = 0.05
_L2_PENALTY = 0.5
_WORD_SHAPE_PATTERNS = [(re.compile(r"\d+"), "9"), (re.compile(r"[^\W\d_]+"), "a")]
_EXAMPLES_SCHEMA = ArrayType(
    columns(kind=TEXT, votes=ArrayType(INT), features=ArrayType(INT))
)
SPANS_SCHEMA = ArrayType(columns(kind=TEXT, start=INT, end=INT, probability=DOUBLE))


@dataclass(frozen=True, eq=False)
class PiiDetector:
    """A fitted PII model, consisting of the label model (`labelers`) and the span classifier's `weights`.

    Each text is scanned in full and independently, so ids, other columns and duplicate rows do not
    affect inference. During fitting, duplicate rows count once per occurrence. Null text is treated
    as empty and has no spans. The `min_probability` threshold is exclusive. A detector fitted on a
    corpus with no candidates reports only the deterministic kinds.
    """

    labelers: LabelModel
    weights: np.ndarray
    min_probability: float = 0.5
    gazetteer: Gazetteer = GAZETTEER

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_column: str = "text",
        examples_per_kind: int = EXAMPLES_PER_KIND,
        gazetteer: DataFrame | None = None,
    ) -> "PiiDetector":
        """Fit a detector on unlabelled documents in a single scan.

        Labeler accuracies are estimated from all candidates. The classifier is trained on a hash-based
        stratified sample: for each kind, up to `examples_per_kind` distinct candidates with a positive
        vote and up to that many without. An optional `gazetteer` table with `kind` and `word` columns,
        such as a list of names, extends the built-in one.
        """
        merged_gazetteer = (
            GAZETTEER
            if gazetteer is None
            else GAZETTEER | _collect_gazetteer(gazetteer)
        )
        examples_df = stage_table(
            docs.select(
                inline(
                    _examples(text_or_empty(text_column), gazetteer=merged_gazetteer)
                )
            ),
            "pii-spans",
        )
        kinds = list(pii_labelers.PROBABILISTIC_KINDS)
        label_model = LabelModel.fit(
            examples_df,
            pii_labelers.LABELERS,
            ASSUMED_ACCURACY,
            assumed_share=0.5,
            kinds=kinds,
        )
        strata = ["kind", f"array_contains(votes, {YES})"]
        sample_df = top_per_key(
            examples_df.distinct(),
            strata,
            ["xxhash64(features)"],
            examples_per_kind,
            "rank",
        )
        examples = sorted(sample_df.collect())
        features = np.zeros((len(examples), N_FEATURES), np.float32)
        labels = np.zeros(len(examples))
        for i, (kind, votes, feature_indices, _) in enumerate(examples):
            features[i, feature_indices] = 1
            labels[i] = (
                sigmoid(label_model.log_odds(votes, kind))
                if YES in votes
                else _UNSUPPORTED_PROBABILITY
            )
        prior = _compute_vote_weights(label_model) * bool(examples)
        return cls(
            label_model,
            prior + fit_logistic(features, labels, _L2_PENALTY, features @ prior),
            gazetteer=merged_gazetteer,
        )

    def spans(self, text_column: str = "text") -> Column:
        """Return an array column of PII spans (`kind`, `start`, `end`, `probability`), ordered by kind and start.

        Offsets are zero-based code points, and `end` is exclusive. Deterministic kinds come first and
        have probability 1. Spans of different kinds may overlap.
        """
        return _spans(text_or_empty(text_column), detector=self)

    def redact(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Replace each span with its kind, such as `[EMAIL]`. Overlapping spans are merged; nulls are preserved."""
        redacted = _redacted(text_or_empty(text_column), detector=self)
        return docs.withColumn(
            text_column, when(col(text_column).isNotNull(), redacted)
        )

    def find(self, text: str) -> list[tuple[Span, float]]:
        deterministic_spans = find_deterministic_spans(text)
        scored = (
            (
                candidate.span,
                float(
                    sigmoid(
                        self.weights[_build_example(candidate, self.gazetteer)[2]].sum()
                    )
                ),
            )
            for candidate in candidates(text, deterministic_spans)
        )
        return [(span, 1.0) for span in deterministic_spans] + [
            match for match in scored if match[1] > self.min_probability
        ]


def _collect_gazetteer(df: DataFrame) -> Gazetteer:
    entries = (
        df.selectExpr("kind", "lower(word)")
        .dropna()
        .distinct()
        .limit(MAX_GAZETTEER_WORDS + 1)
        .collect()
    )
    if len(entries) > MAX_GAZETTEER_WORDS:
        raise ValueError(f"a gazetteer may have {MAX_GAZETTEER_WORDS} words at most")
    return frozenset(map(tuple, entries))


def _compute_vote_weights(label_model: LabelModel) -> np.ndarray:
    """Return each labeler's no/abstain/yes log-likelihood ratios, followed by the log-odds given no positive vote."""
    ratios = [
        ((1 - on_yes) / on_no, 1, on_yes / (1 - on_no))
        for on_yes, on_no in label_model.accuracies.values()
    ]
    reserved_weights = np.append(np.log(ratios), logit(_UNSUPPORTED_PROBABILITY))
    return np.pad(reserved_weights, (0, N_FEATURES - len(reserved_weights)))


def _build_example(
    candidate: Candidate, gazetteer: Gazetteer
) -> tuple[str, list[int], list[int]]:
    """Return a candidate's kind, labeler votes and active feature indices."""
    kind, shape = candidate.span.kind, candidate.text
    for pattern, symbol in _WORD_SHAPE_PATTERNS:
        shape = pattern.sub(symbol, shape)
    votes = pii_labelers.apply_labelers(candidate, gazetteer)
    features = [
        "kind",
        f"votes {votes}",
        f"shape {shape}",
        f"length {len(candidate.text).bit_length()}",
        *(f"word {word}" for word in candidate.words[:1] + candidate.words[-1:]),
        *(f"before {word}" for word in candidate.before),
    ]
    # Reserve the first indices for the votes and the no-positive-vote flag, so hashed features cannot collide with them.
    n_reserved = 3 * len(votes) + 1
    # Most candidates have no positive vote. Give them separate weights so they do not dominate the others.
    has_yes_vote = YES in votes
    n_buckets = (N_FEATURES - n_reserved) // 2
    hashed = {
        n_reserved
        + 2 * (zlib.crc32(f"{kind} {feature}".encode()) % n_buckets)
        + has_yes_vote
        for feature in features
    }
    reserved = (
        [3 * i + 1 + vote for i, vote in enumerate(votes)]
        if has_yes_vote
        else [n_reserved - 1]
    )
    return kind, votes, reserved + sorted(hashed)


@vectorized(_EXAMPLES_SCHEMA)
def _examples(texts: pa.Array, gazetteer: Gazetteer) -> pa.Array:
    examples = [
        [
            _build_example(candidate, gazetteer)
            for candidate in candidates(text, find_deterministic_spans(text))
        ]
        for text in map(pa.StringScalar.as_py, texts)
    ]
    return pa.array(examples, to_arrow_type(_EXAMPLES_SCHEMA))


@vectorized(SPANS_SCHEMA)
def _spans(texts: pa.Array, detector: PiiDetector) -> pa.Array:
    spans = [
        [(*span, probability) for span, probability in detector.find(text.as_py())]
        for text in texts
    ]
    return pa.array(spans, to_arrow_type(SPANS_SCHEMA))


@vectorized(TEXT)
def _redacted(texts: pa.Array, detector: PiiDetector) -> pa.Array:
    def redact(text: str) -> str:
        parts, cursor = [], 0
        for span, _ in sorted(
            detector.find(text), key=lambda match: (match[0].start, -match[0].end)
        ):
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
            cursor = max(cursor, span.end)
        return "".join([*parts, text[cursor:]])

    return pa.array([redact(text.as_py()) for text in texts], pa.string())
