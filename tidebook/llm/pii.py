"""Detect and redact personally identifiable information (PII).

Spans with an unambiguous format (certain spans) are always redacted. In addition, high-recall
patterns generate overlapping candidates, which boosted trees score on format and context features.
Candidates whose calibrated probability meets a threshold are selected, highest probability first.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, pmod

from tidebook.llm import documents
from tidebook.llm.boosting import BoostedTrees
from tidebook.llm.documents import TEXT
from tidebook.llm.pii_features import extract_features
from tidebook.llm.pii_spans import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    find_candidate_spans,
    find_certain_spans,
)
from tidebook.llm.sampling import sample_by_hash
from tidebook.llm.tasks import map_slices
from tidebook.session import materialize

PII_SPANS = "pii_spans"
REDACTED = "redacted"

_CANDIDATE_BATCH_SIZE = 20_000
_CALIBRATION_FOLDS = 4
_DETECTION_SCHEMA = (
    "struct<spans:array<struct<kind:string,start:int,end:int,is_certain:boolean,"
    "probability:double>>,redacted:string>"
)


@dataclass(frozen=True)
class Detector:
    """Boosted trees with an isotonic calibration curve (margin to probability) per PII kind."""

    trees: BoostedTrees
    curves: dict[str, tuple[list[float], list[float]]]

    def probabilities(self, kinds: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return each candidate's calibrated probability, or 0 if its kind is uncalibrated."""
        margins = self.trees.margins(features)
        calibrated = np.zeros(len(kinds))
        for kind, curve in self.curves.items():
            calibrated[kinds == kind] = np.interp(margins[kinds == kind], *curve)
        return calibrated


def fit_detector(examples: DataFrame, max_training_rows: int = 20_000) -> Detector:
    """Train a detector on rows of ``text`` and ground-truth ``spans`` (kind, start, end).

    A quarter of the texts is held out, and all of their candidates are used for calibration. The
    trees are fitted on a hash-based sample of at most ``max_training_rows`` remaining candidates.
    Null texts and span lists are treated as empty. With no examples, only certain spans are found.
    """
    is_held_out = pmod(documents.variant(), lit(_CALIBRATION_FOLDS)) == 0
    texts = examples.select(
        documents.text().alias(TEXT), "spans", is_held_out.alias("held_out")
    )
    schema = "held_out boolean, kind string, is_right boolean, features array<double>"
    candidates = materialize(texts.mapInArrow(_label_candidates, schema))

    sample = sample_by_hash(
        candidates.where("NOT held_out"), "features", max_training_rows
    ).toArrow()
    if not sample.num_rows:
        return Detector(BoostedTrees(()), {})
    features = _to_feature_matrix(sample["features"])
    labels = sample["is_right"].to_numpy().astype(float)
    trees = BoostedTrees.fit(
        features, labels, 60, depth=5, learning_rate=0.4, subsample=0.6
    )

    margin = map_slices(
        col("features"),
        lambda x: pa.array(trees.margins(_to_feature_matrix(x))),
        "double",
    )
    histogram = (
        candidates.where("held_out")
        .select("kind", "is_right", F.round(margin, 1).alias("margin"))
        .groupBy("kind", "margin")
        .agg(count_if("is_right"), count("*"))
        .collect()
    )
    bins_by_kind = {
        kind: sorted(row[1:] for row in histogram if row.kind == kind) for kind in KINDS
    }
    return Detector(
        trees,
        {kind: _fit_isotonic(bins) for kind, bins in bins_by_kind.items() if bins},
    )


def redact_personal_data(
    docs: DataFrame, detector: Detector, min_probability: float = 0.6
) -> DataFrame:
    """Add ``pii_spans`` and a ``redacted`` copy of the text with placeholders such as [EMAIL].

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points, ``is_certain`` and a
    ``probability``. Spans are sorted by kind and start, and model-predicted spans never overlap
    each other. Null text has no spans. Rows are processed independently, without a shuffle. See
    :mod:`tidebook.llm.documents` for how other columns are handled.
    """
    detections = map_slices(
        documents.text(), partial(_detect, detector, min_probability), _DETECTION_SCHEMA
    )

    def to_columns(result: Column) -> dict[str, Column]:
        return {
            PII_SPANS: result["spans"],
            REDACTED: coalesce(result[REDACTED], documents.text()),
        }

    return documents.with_derived_columns(docs, detections, to_columns)


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def label_spans(example: dict) -> Iterator[dict]:
        annotations = filter(None, example["spans"] or ())
        true_spans = {
            (span["kind"], span["start"], span["end"]) for span in annotations
        }
        for span in find_candidate_spans(example[TEXT]):
            yield {
                "held_out": example["held_out"],
                "kind": span.kind,
                "is_right": span in true_spans,
                "features": list(map(float, extract_features(example[TEXT], span))),
            }

    rows = (
        row
        for batch in batches
        for example in batch.to_pylist()
        for row in label_spans(example)
    )
    return (
        pa.RecordBatch.from_pylist(list(chunk))
        for chunk in batched(rows, _CANDIDATE_BATCH_SIZE)
    )


def _to_feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asfortranarray(
        pc.list_flatten(features).to_numpy().reshape(len(features), -1)
    )


def _fit_isotonic(
    bins: Sequence[tuple[float, int, int]],
) -> tuple[list[float], list[float]]:
    """Fit an isotonic curve to (margin, positives, total) bins by pooling adjacent violators."""
    pools: list[tuple[float, float, int, int]] = []
    for margin, n_pos, n_total in bins:
        min_margin = margin
        while pools and pools[-1][2] * n_total >= n_pos * pools[-1][3]:
            min_margin, _, prev_n_pos, prev_n_total = pools.pop()
            n_pos, n_total = n_pos + prev_n_pos, n_total + prev_n_total
        pools.append((min_margin, margin, n_pos, n_total))
    points = {
        bound: n_pos / n_total for *bounds, n_pos, n_total in pools for bound in bounds
    }
    return list(points), list(points.values())


def _detect(detector: Detector, min_probability: float, texts: pa.Array) -> pa.Array:
    indices = pc.indices_nonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN))
    matched_texts = dict(zip(indices.to_pylist(), texts.take(indices).to_pylist()))
    span_scores: dict[int, dict[Span, float]] = {i: {} for i in matched_texts}
    candidates = (
        (i, span)
        for i, text in matched_texts.items()
        for span in find_candidate_spans(text)
    )
    for batch in batched(candidates, _CANDIDATE_BATCH_SIZE):
        features = np.array(
            [extract_features(matched_texts[i], span) for i, span in batch], float
        )
        probabilities = detector.probabilities(
            np.array([span.kind for _, span in batch]), features
        )
        for (i, span), probability in zip(batch, probabilities.tolist()):
            if probability >= min_probability:
                span_scores[i][span] = probability

    results = [([], None)] * len(texts)
    for i, text in matched_texts.items():
        if spans := _select_spans(text, span_scores[i]):
            results[i] = (spans, _redact(text, spans))
    span_fields = {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
    span_type = pa.struct(
        {**span_fields, "is_certain": pa.bool_(), "probability": pa.float64()}
    )
    return pa.array(
        results, pa.struct({"spans": pa.list_(span_type), REDACTED: pa.string()})
    )


def _select_spans(text: str, scores: dict[Span, float]) -> list[tuple]:
    """Select all certain spans, then greedily add candidates by descending score and length.

    Skip candidates that overlap a selected candidate or are fully covered by certain spans.
    """
    selected = [(*span, True, 1.0) for span in find_certain_spans(text)]
    certain_mask, predicted_mask = np.zeros((2, len(text)), bool)
    for _, start, end, *_ in selected:
        certain_mask[start:end] = True
    for span in sorted(scores, key=lambda s: (-scores[s], s.start - s.end)):
        span_slice = slice(span.start, span.end)
        if not predicted_mask[span_slice].any() and not certain_mask[span_slice].all():
            predicted_mask[span_slice] = True
            selected.append((*span, False, scores[span]))
    return sorted(selected, key=lambda span: (KINDS.index(span[0]), *span[1:3]))


def _redact(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
