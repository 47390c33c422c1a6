"""Holdout evaluation results, collected for logs, reports and metrics files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from scorelake.errors import EmptyResultError
from scorelake.operators.metrics import (
    compute_average_metrics,
    compute_class_metrics,
    compute_confusion_counts,
)
from scorelake.operators.reports import format_classification_report
from scorelake.runtime import materialize
from scorelake.sources import storage

METRICS_FILE = "metrics.json"
REPORT_FILE = "class_report.txt"


@dataclass(frozen=True)
class Evaluation:
    """Materialized confusion ``counts``, overall ``scores`` and the classification ``report``."""

    counts: DataFrame
    scores: Mapping[str, float]
    report: str

    @classmethod
    def of(cls, predictions_df: DataFrame, label_col: str) -> Evaluation:
        """Evaluate ``predicted_label`` against ``label_col`` in one pass over the predictions."""
        counts_df = materialize(
            compute_confusion_counts(predictions_df, label_col, "predicted_label")
        )
        summary_df = compute_average_metrics(
            compute_class_metrics(counts_df),
            also=[format_classification_report().alias("report")],
        )
        scores = summary_df.first().asDict()
        if not scores["n_samples"]:
            raise EmptyResultError("there are no held-out rows to evaluate on")
        report = scores.pop("report")
        return cls(counts_df, scores, report)

    def confusion(self) -> dict[tuple[str, str], int]:
        """Return sample counts keyed by actual and predicted label."""
        return {
            (actual, predicted): n
            for actual, predicted, n in sorted(self.counts.collect())
        }

    def headline(self, digits: int | None = None) -> dict[str, float]:
        """Return accuracy and weighted F1, rounded if ``digits`` is given."""
        metrics = {name: self.scores[name] for name in ("accuracy", "weighted_f1")}
        return (
            metrics
            if digits is None
            else {k: round(v, digits) for k, v in metrics.items()}
        )

    def publish(
        self, spark: SparkSession, model_dir: str, metrics: Mapping[str, object]
    ) -> None:
        """Write the metrics file and the classification report to the model directory."""
        storage.write_json(spark, f"{model_dir}/{METRICS_FILE}", metrics)
        storage.write_text(spark, f"{model_dir}/{REPORT_FILE}", self.report + "\n")
