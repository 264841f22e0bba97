"""A document quality classifier co-trained on content and metadata features.

Based on Blum and Mitchell, "Combining Labeled and Unlabeled Data with Co-Training" (1998). Each
view has its own logistic regression. In every round, each model scores all unlabelled documents,
and its most confident predictions become pseudo-labels for the other. Both are then calibrated on
held-out labels and their log odds are summed, so an uninformative view has little influence.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendreach.llm.batches import list_array_to_matrix
from spendreach.llm.labels import sample_labelled_rows
from spendreach.llm.quality_views import NUM_CODES, content_view, metadata_view
from spendreach.llm.rows import pack, unpack
from spendreach.sources.scratch import materialize

MAX_EXAMPLES = 20_000
QUALITY_THRESHOLD = 0.5

# Maps each teacher view to the student view that receives its pseudo-labels.
_STUDENT_VIEWS = {"content": "metadata", "metadata": "content"}
_NUM_FOLDS = 4


@dataclass
class ViewModel:
    """A linear model that predicts the log odds of a document being high quality from one view."""

    value_weights: np.ndarray
    code_weights: np.ndarray
    intercept: float

    def log_odds(self, view: Column) -> Column:
        """Return the predicted log odds as a column expression."""
        products = F.zip_with(
            view["values"], _array_literal(self.value_weights), lambda x, w: x * w
        )
        code_weights = _array_literal(self.code_weights)
        terms = F.concat(
            products, F.transform(view["codes"], lambda code: code_weights[code])
        )
        return F.aggregate(
            terms, F.lit(float(self.intercept)), lambda total, term: total + term
        )

    def rescaled(self, slope: float, shift: float) -> ViewModel:
        """Return a model that predicts ``slope * log_odds + shift``."""
        intercept = self.intercept * slope + shift
        return ViewModel(
            self.value_weights * slope, self.code_weights * slope, intercept
        )


@dataclass
class QualityModel:
    """The prior log odds of a high-quality document, and the calibrated model for each view."""

    prior: float
    views: dict[str, ViewModel] = field(default_factory=dict)
    pseudo_labels: dict[str, int] = field(
        default_factory=dict
    )  # Number received by each view.


def build_document_views(docs: DataFrame) -> DataFrame:
    """Materialize each document's ``doc_id`` and feature views, which are all training needs.

    Reads ``text``, ``source``, ``lang`` and ``n_chars``. Nulls in the last three are treated as
    regular values.
    """
    return materialize(
        pack(docs, doc_id=F.col("doc_id"), **_build_view_columns()).drop("row")
    )


def fit_quality_model(
    doc_views: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    rounds: int = 3,
    per_round: int = 500,
    confidence: float = 0.97,
) -> QualityModel:
    """Co-train on :func:`build_document_views` output and ``quality`` labels for a subset of it.

    Uses at most ``max_examples`` labelled documents. Each round lets a view pseudo-label
    ``per_round`` more unlabelled documents, in the class proportions of the labels, provided the
    predicted probability is at least ``confidence``. Pseudo-labels are reselected every round, so
    early mistakes can be corrected. Only the features of the pseudo-labelled documents and the
    labelled sample are collected to the driver.

    Null and conflicting labels are ignored. If only one class remains, every document scores the
    smoothed positive rate, which is 0.5 without labels. The same applies if there are too few
    labels to show that either view is predictive.
    """
    labelled = (
        sample_labelled_rows(doc_views, labels, "quality", max_examples)
        .toArrow()
        .sort_by("doc_id")
    )
    num_positive = int(labelled["label"].to_numpy().sum())
    prior = log((num_positive + 1) / (len(labelled) - num_positive + 1))
    if num_positive in (0, len(labelled)):
        return QualityModel(prior)

    labelled_ids = (
        labels.filter(F.col("quality").isNotNull()).select("doc_id").distinct()
    )
    unlabelled = materialize(
        doc_views.join(labelled_ids, "doc_id", "left_anti").select(*_STUDENT_VIEWS)
    )
    labelled = labelled.select([*_STUDENT_VIEWS, "label"])
    pseudo_labelled = dict.fromkeys(_STUDENT_VIEWS, labelled.slice(0, 0))
    for round_num in range(1, rounds + 1):
        teachers = {
            view: _fit_view(view, labelled, pseudo_labelled[view])
            for view in _STUDENT_VIEWS
        }
        class_rates = {
            1: num_positive / len(labelled),
            0: 1 - num_positive / len(labelled),
        }
        quotas = {
            label: ceil(round_num * per_round * rate)
            for label, rate in class_rates.items()
        }
        pseudo_labelled = _select_pseudo_labels(
            unlabelled, teachers, quotas, log(confidence / (1 - confidence))
        )
    view_models = {
        view: _fit_calibrated_view(view, labelled, pseudo_labelled[view])
        for view in _STUDENT_VIEWS
    }
    return QualityModel(
        prior, view_models, {view: len(rows) for view, rows in pseudo_labelled.items()}
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add ``score``, the probability of high quality, and ``keep`` (``score >= threshold``).

    ``content_score`` and ``metadata_score`` hold the probability from each view alone. Null or
    whitespace-only texts score 0. Rows are scored independently, without a shuffle, so duplicates
    are preserved and get the same score.
    """
    return _add_scores(pack(docs, **_build_view_columns()), model, threshold)


def score_views(
    doc_views: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Like :func:`score_quality`, but use :func:`build_document_views` to avoid rereading text."""
    return _add_scores(
        pack(doc_views, **{name: F.col(name) for name in _build_view_columns()}),
        model,
        threshold,
    )


def _add_scores(packed: DataFrame, model: QualityModel, threshold: float) -> DataFrame:
    log_odds = dict.fromkeys(_STUDENT_VIEWS, F.lit(model.prior))
    log_odds |= {
        view: view_model.log_odds(F.col(view))
        for view, view_model in model.views.items()
    }
    combined = _sigmoid(F.col("content") + F.col("metadata") - model.prior)
    score = F.when(F.col("has_words"), combined).otherwise(0.0)
    return unpack(
        packed.withColumns(log_odds),
        score=score,
        keep=score >= threshold,
        **{f"{view}_score": _sigmoid(F.col(view)) for view in log_odds},
    )


def _build_view_columns() -> dict[str, Column]:
    has_words = F.col("text").rlike(r"\S")
    return {
        "content": content_view(),
        "metadata": metadata_view(),
        "has_words": has_words,
    }


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _array_literal(values: np.ndarray) -> Column:
    """Build an array literal from JSON, as ``F.lit`` would make one JVM call per element."""
    return F.from_json(F.lit(str(values.tolist())), "array<double>")


def _select_pseudo_labels(
    unlabelled: DataFrame,
    teachers: dict[str, ViewModel],
    quotas: dict[int, int],
    min_log_odds: float,
) -> dict[str, pa.Table]:
    """Return, for each view, the documents that the other view labels most confidently."""
    selections = []
    for view, teacher in teachers.items():
        log_odds = teacher.log_odds(F.col(view))
        for label, quota in quotas.items():
            scored = unlabelled.withColumn("sureness", log_odds if label else -log_odds)
            most_confident = scored.orderBy(
                F.desc("sureness"), F.xxhash64(*_STUDENT_VIEWS)
            ).limit(quota)
            columns = [
                *_STUDENT_VIEWS,
                F.lit(label).alias("label"),
                F.lit(_STUDENT_VIEWS[view]).alias("pupil"),
            ]
            selections.append(
                most_confident.filter(F.col("sureness") >= min_log_odds).select(columns)
            )
    pseudo_labelled = reduce(DataFrame.union, selections).toArrow()
    return {
        view: pseudo_labelled.filter(pc.field("pupil") == view) for view in teachers
    }


def _build_training_arrays(
    view: str, *tables: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extract a view's numeric values, categorical codes and labels as NumPy arrays."""
    tables = [table for table in tables if len(table)]
    values, codes = (
        np.concatenate(
            [
                list_array_to_matrix(pc.struct_field(table[view], name))
                for table in tables
            ]
        )
        for name in ("values", "codes")
    )
    return (
        values.astype(float),
        codes,
        np.concatenate([table["label"] for table in tables]),
    )


def _fit_view(view: str, *tables: pa.Table) -> ViewModel:
    values, codes, labels = _build_training_arrays(view, *tables)
    # Floor the standard deviation so that scaling does not amplify near-constant features.
    mean = values.mean(axis=0)
    std = np.maximum(values.std(axis=0), 0.05)
    unique_codes, columns = np.unique(codes, return_inverse=True)
    indicators = np.zeros((len(labels), len(unique_codes)))
    np.add.at(indicators, (np.arange(len(labels))[:, None], columns), 1)

    weights, intercept = _fit_logistic_regression(
        np.hstack([(values - mean) / std, indicators]), labels
    )
    value_weights = weights[: len(mean)] / std
    code_weights = np.zeros(NUM_CODES)
    code_weights[unique_codes] = weights[len(mean) :]
    return ViewModel(value_weights, code_weights, intercept - mean @ value_weights)


def _fit_calibrated_view(
    view: str, labelled: pa.Table, pseudo_labelled: pa.Table
) -> ViewModel:
    """Fit the view's final model, Platt-scaled on out-of-fold predictions of the true labels."""
    values, codes, labels = _build_training_arrays(view, labelled)
    folds = np.argsort(np.argsort(labels, kind="stable")) % _NUM_FOLDS
    oof_log_odds = np.empty(len(labels))
    for fold in np.unique(folds):
        held_out = folds == fold
        model = _fit_view(view, labelled.filter(~held_out), pseudo_labelled)
        code_terms = model.code_weights[codes[held_out]].sum(axis=1)
        oof_log_odds[held_out] = (
            values[held_out] @ model.value_weights + code_terms + model.intercept
        )
    (slope,), shift = _fit_logistic_regression(oof_log_odds[:, None], labels)
    if slope <= 0:
        # Fall back to the base rate if the view does no better than chance.
        slope = 0.0
        shift = log(labels.mean() / (1 - labels.mean()))
    return _fit_view(view, labelled, pseudo_labelled).rescaled(slope, shift)


def _fit_logistic_regression(
    design: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit L2-regularised logistic regression by Newton's method; return weights and intercept."""
    design = np.column_stack([design, np.ones(len(design))])
    penalty = np.append(np.ones(design.shape[1] - 1), 0.01)
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (design.T * (probs * (1 - probs))) @ design + np.diag(penalty)
        step = np.linalg.solve(hessian, design.T @ (labels - probs) - penalty * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights[:-1], weights[-1]
