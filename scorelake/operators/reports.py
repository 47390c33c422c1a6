"""Text formatting for the classification report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorelake.operators.metrics import SCORE_COLUMNS, support_weighted

_REPORT_HEADER = (
    f"{'':>20} {'precision':>10} {'recall':>10} {'f1-score':>10} {'support':>10}"
)
_SCORE_LINE_FORMAT = "%20s %10.2f %10.2f %10.2f %10d"
_ACCURACY_LINE_FORMAT = f"{'accuracy':>20} %32.2f %10d"


def format_classification_report() -> Column:
    """Return an aggregate expression that formats `compute_class_metrics` output as a text table.

    The table has one line per class, followed by accuracy and the macro and weighted averages.
    """
    score_cols = SCORE_COLUMNS.values()
    n_samples = F.sum("support")
    class_line = F.format_string(
        _SCORE_LINE_FORMAT, "class_label", *score_cols, "support"
    ).alias("line")
    return F.concat_ws(
        "\n",
        F.lit(_REPORT_HEADER + "\n"),
        F.sort_array(F.collect_list(F.struct("class_label", class_line)))["line"],
        F.format_string(
            "\n" + _ACCURACY_LINE_FORMAT, F.sum("n_hits") / n_samples, n_samples
        ),
        F.format_string(
            _SCORE_LINE_FORMAT, F.lit("macro avg"), *map(F.avg, score_cols), n_samples
        ),
        F.format_string(
            _SCORE_LINE_FORMAT,
            F.lit("weighted avg"),
            *map(support_weighted, score_cols),
            n_samples,
        ),
    )
