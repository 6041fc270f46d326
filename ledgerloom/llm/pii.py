"""Detect and redact personally identifiable information (PII) using weak supervision.

Pattern, gazetteer and context labelers vote on candidate spans. Spark counts how often each
combination of votes and features occurs across all documents. From that table, whose size is
bounded by the number of combinations, expectation-maximisation estimates each labeler's accuracy
and the fraction of candidates that are PII. The resulting soft labels train a logistic span
classifier. The name gazetteers are also learned from the corpus, so no labelled data is needed.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import decode_texts, derive_columns, pieces
from ledgerloom.llm.documents import text_or_empty
from ledgerloom.llm.gazetteers import learn_gazetteers
from ledgerloom.llm.pii_labelers import (
    FEATURES,
    LABELERS,
    Gazetteers,
    AmbiguousKind,
    Span,
    candidates,
    find_deterministic_spans,
)

SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, certain: boolean>>"
)

# A labeler's prior accuracy is weighted as this many votes; estimates are clipped to the range.
PRIOR_PSEUDOCOUNT = 50
ACCURACY_RANGE = (0.55, 0.98)

# Keep the class prior below 0.5, so a candidate with no positive votes is more likely not PII.
MAX_PRIOR = 0.4

# Sample weight for augmented training examples in which one vote is masked.
MASKED_VOTE_WEIGHT = 0.05


@dataclass(frozen=True)
class SpanClassifier:
    """A PII classifier with a class prior, labeler accuracies and weights per ambiguous kind."""

    kinds: Sequence[AmbiguousKind]
    priors: dict[str, float]
    accuracies: dict[str, np.ndarray]
    weights: dict[str, np.ndarray]

    @classmethod
    def fit(
        cls, docs: DataFrame, gazetteers: Gazetteers | None = None
    ) -> "SpanClassifier":
        """Fit on all candidate spans in ``docs``, also learning ``gazetteers`` if not provided."""
        classifier = cls((gazetteers or learn_gazetteers(docs)).kinds(), {}, {}, {})
        evidence_by_kind = defaultdict(list)
        for row in sorted(_count_evidence(docs, classifier.kinds).collect()):
            evidence_by_kind[row.kind].append([*row.evidence, row.times])
        for kind in classifier.kinds:
            table = np.array(evidence_by_kind[kind.name], float).reshape(
                -1, len(LABELERS) + len(FEATURES) + 1
            )
            evidence, counts = table[:, :-1], table[:, -1]
            accuracies, prior = fit_label_model(
                evidence[:, : len(LABELERS)], counts, kind.prior
            )
            classifier.priors[kind.name], classifier.accuracies[kind.name] = (
                prior,
                accuracies,
            )
            classifier.weights[kind.name] = _fit_weights(
                evidence, counts, accuracies, prior
            )
        return classifier

    def spans(self, text: str) -> list[Span]:
        """Return the deterministic spans, then the accepted candidates they do not fully cover.

        Each group is ordered by kind, then by start offset.
        """
        deterministic_spans = find_deterministic_spans(text)
        covered = bytearray(len(text))
        for span in deterministic_spans:
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
        return deterministic_spans + [
            span
            for span, evidence in candidates(text, self.kinds)
            if 0 in covered[span.start : span.end]
            and self.weights[span.kind] @ (*evidence, 1) > 0
        ]


def find_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Replace the ``text`` column with a ``spans`` column of detected PII.

    Email addresses, IP addresses, card numbers and international phone numbers that pass validation
    are always reported and marked ``certain``. The classifier, fitted to ``docs`` by default, adds
    spans of other kinds. Null and empty texts have no spans; long texts are scanned in full. Every
    input row produces one output row, including duplicates. Other columns pass through unchanged,
    including nulls, but an existing ``spans`` column is overwritten. Empty input produces empty
    output.
    """
    classifier = classifier or SpanClassifier.fit(docs)

    def detect_spans(texts):
        return [[classifier.spans(text) for text in decode_texts(texts)]]

    return derive_columns(
        docs, text_or_empty(), lambda: detect_spans, SPANS_SCHEMA, drop=("text",)
    )


def redact(docs: DataFrame, classifier: SpanClassifier | None = None) -> DataFrame:
    """Replace each span detected by ``find_personal_data`` with a tag such as ``[EMAIL]``.

    Overlapping spans are merged into one tag. Null text stays null; ``text`` becomes the last
    column.
    """
    classifier = classifier or SpanClassifier.fit(docs)

    def redact_batch(texts):
        redacted_texts = [
            _replace_spans_with_tags(text, classifier.spans(text))
            for text in decode_texts(texts.fill_null(""))
        ]
        return [pa.array(redacted_texts, pa.string(), mask=texts.is_null())]

    return derive_columns(
        docs, F.col("text").cast("string"), lambda: redact_batch, "text string"
    )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, initial_prior: float
) -> tuple[np.ndarray, float]:
    """Estimate each labeler's accuracy and the PII class prior by expectation-maximisation.

    ``counts`` holds the frequency of each row of ``votes``. Only candidates with multiple votes are
    used as evidence, since a single vote could only confirm itself. The remaining candidates
    contribute to the class prior at the rate ``initial_prior``.
    """
    prior_accuracies = np.array(list(LABELERS.values()))
    smoothed_total = counts.sum() + PRIOR_PSEUDOCOUNT
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    accuracies = prior_accuracies
    prior = initial_prior
    vote_totals = counts @ (votes != 0) + PRIOR_PSEUDOCOUNT
    for _ in range(500):
        posterior = _sigmoid(_logit(prior) + votes @ _logit(accuracies))
        expected_correct = (counts * posterior) @ (votes > 0) + (
            counts * (1 - posterior)
        ) @ (votes < 0)
        previous_params = [*accuracies, prior]
        accuracies = np.clip(
            (expected_correct + PRIOR_PSEUDOCOUNT * prior_accuracies) / vote_totals,
            *ACCURACY_RANGE,
        )
        prior = min(
            initial_prior + counts @ (posterior - initial_prior) / smoothed_total,
            MAX_PRIOR,
        )
        if np.allclose(previous_params, [*accuracies, prior]):
            break
    return accuracies, float(prior)


def _fit_weights(
    evidence: np.ndarray, counts: np.ndarray, accuracies: np.ndarray, prior: float
) -> np.ndarray:
    """Fit logistic regression to the soft labels, regularised towards the label model's weights.

    The data is augmented with copies that each mask one vote, so the non-vote features learn to
    compensate for it.
    """
    label_model_weights = np.concatenate(
        [_logit(accuracies), np.zeros(len(FEATURES)), [_logit(prior)]]
    )
    design_matrix = np.column_stack([evidence, np.ones(len(evidence))])
    masks = 1 - np.eye(len(LABELERS), len(label_model_weights))
    examples = np.concatenate(
        [design_matrix, *[design_matrix * mask for mask in masks]]
    )
    masked_sample_weights = (
        MASKED_VOTE_WEIGHT * counts * (evidence[:, : len(LABELERS)].T != 0)
    )
    sample_weights = np.concatenate([counts, *masked_sample_weights])
    soft_labels = np.tile(
        _sigmoid(design_matrix @ label_model_weights), len(LABELERS) + 1
    )
    # This is an upper bound on the Hessian of the logistic loss, so every step reduces the loss.
    hessian_bound = (
        examples.T * sample_weights
    ) @ examples / 4 + PRIOR_PSEUDOCOUNT * np.eye(len(label_model_weights))
    weights = label_model_weights
    for _ in range(200):
        residuals = sample_weights * (_sigmoid(examples @ weights) - soft_labels)
        gradient = residuals @ examples + PRIOR_PSEUDOCOUNT * (
            weights - label_model_weights
        )
        weights = weights - np.linalg.solve(hessian_bound, gradient)
    return weights


def _count_evidence(docs: DataFrame, kinds: Sequence[AmbiguousKind]) -> DataFrame:
    def count_partition(batches):
        counts = Counter(
            (span.kind, evidence)
            for batch in pieces(batches)
            for text in decode_texts(batch.column(0))
            for span, evidence in candidates(text, kinds)
        )
        if counts:
            kind_names, evidence = zip(*counts)
            yield pa.record_batch(
                {"kind": kind_names, "evidence": evidence, "times": [*counts.values()]}
            )

    schema = "kind string, evidence array<long>, times long"
    partial_counts = docs.select(text_or_empty()).mapInArrow(count_partition, schema)
    return partial_counts.groupBy("kind", "evidence").agg(F.sum("times").alias("times"))


def _replace_spans_with_tags(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _logit(probability):
    return np.log(probability / (1 - probability))


def _sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))
