"""Training recipes: feature scaling, class balancing and ensemble composition."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any, Literal

from pyspark.sql import DataFrame

from scorelake.domain import FEATURES, LABEL, SAMPLE_KEY, SEED
from scorelake.ml.boosting import BoostedTreesEstimator
from scorelake.ml.classifier import Classifier
from scorelake.ml.learners import Forest, Learner, LogisticLearner, DecisionTreeLearner
from scorelake.ml.scaler import Scaler
from scorelake.ml.training_set import EDGE_SAMPLE_ROWS, MAX_TREE_ROWS, TrainingSet
from scorelake.operators.balancing import oversample_randomly, smote
from scorelake.runtime import materialize

_LOGGED_PARAMS = (
    "balancing",
    "neighbours",
    "scale_first",
    "seed",
    "edge_sample_rows",
    "max_tree_rows",
)


@dataclass(frozen=True)
class FitResult:
    """A classifier and its ``n_rows`` balanced training ``rows`` (scaled if ``scale_first``)."""

    classifier: Classifier
    rows: DataFrame
    n_rows: int


@dataclass(frozen=True)
class TrainingRecipe:
    """Configuration for training a classifier on labelled rows with no missing values.

    With ``scale_first``, the scaler is fitted on the original rows and balancing uses z-scores.
    Otherwise balancing uses raw values and the scaler is fitted on the balanced rows.
    ``neighbours`` is the number of nearest neighbours SMOTE samples from. See `TrainingSet` for
    the two sample sizes; they do not limit which rows can be scored.
    """

    name: str
    learners: Sequence[Learner]
    weights: Sequence[float] | None = None
    balancing: Literal["smote", "random"] | None = None
    scale_first: bool = True
    features: Sequence[str] = FEATURES
    seed: int = SEED
    neighbours: int = 1
    edge_sample_rows: int = EDGE_SAMPLE_ROWS
    max_tree_rows: int = MAX_TREE_ROWS

    def balance(
        self, df: DataFrame, key: str = SAMPLE_KEY, label: str = LABEL
    ) -> DataFrame:
        """Oversample the minority classes using the configured balancing method, if any."""
        if self.balancing == "smote":
            return materialize(
                smote(df, key, label, self.features, self.seed, self.neighbours)
            )
        if self.balancing == "random":
            return materialize(
                oversample_randomly(df, key, label, self.features, self.seed)
            )
        return df

    def fit(
        self, df: DataFrame, key: str = SAMPLE_KEY, label: str = LABEL
    ) -> FitResult:
        """Train on all of ``df``. The caller must exclude any holdout rows beforehand."""
        if self.scale_first:
            scaler = Scaler.fit(df, self.features)
            balanced_df = scaled_df = self.balance(scaler.transform(df), key, label)
        else:
            balanced_df = self.balance(df, key, label)
            scaler = Scaler.fit(balanced_df, self.features)
            scaled_df = scaler.transform(balanced_df)
        key_cols = [key, "draw_no"] if self.balancing else [key]
        training_set = replace(
            TrainingSet.build(scaled_df, key_cols, label, self.features),
            edge_sample_rows=self.edge_sample_rows,
            max_tree_rows=self.max_tree_rows,
        )
        classifier = Classifier.fit(
            training_set, scaler, self.learners, self.weights, self.seed
        )
        return FitResult(classifier, balanced_df, training_set.n_rows)

    @property
    def model_type(self) -> str:
        return f"SoftVote({', '.join(learner.name for learner in self.learners)})"

    def parameters(self) -> dict[str, Any]:
        """Return the recipe and learner parameters as a flat dict for run tracking."""
        params = {name: getattr(self, name) for name in _LOGGED_PARAMS}
        for learner, weight in zip(
            self.learners, self.weights or [1] * len(self.learners)
        ):
            learner_params = {**asdict(learner), "weight": weight}
            params |= {
                f"{learner.name}.{name}": value
                for name, value in learner_params.items()
            }
        return params


# The tuned hyperparameters used by the lender, followed by the baselines they are compared with.
TUNED_LOGISTIC = LogisticLearner(max_iterations=2000, balanced=True)
TUNED_FOREST = Forest(trees=200, depth=12, balanced=True)
TUNED_BOOSTED = BoostedTreesEstimator(iterations=200, rate=0.05, depth=6)
SUBSAMPLED_BOOSTED = BoostedTreesEstimator(
    iterations=200, rate=0.05, depth=6, row_share=0.8, feature_share=0.8
)

BASELINE_LOGISTIC = LogisticLearner(max_iterations=1000)
BASELINE_FOREST = Forest(trees=100)
BASELINE_BOOSTED = BoostedTreesEstimator(iterations=100, rate=0.3, depth=6)

# Recipes used by the training jobs.
PRODUCTION = TrainingRecipe(
    "production", (TUNED_FOREST, TUNED_BOOSTED, TUNED_LOGISTIC), balancing="smote"
)

CHAMPION = TrainingRecipe(
    "champion",
    (BASELINE_LOGISTIC, Forest(trees=200), DecisionTreeLearner(depth=10)),
    balancing="smote",
    scale_first=False,
)

WEIGHTED_VOTE = TrainingRecipe(
    "weighted-vote",
    (BASELINE_LOGISTIC, Forest(trees=200, balanced=True), DecisionTreeLearner()),
    weights=(1, 3, 1),
    balancing="random",
    scale_first=False,
)

SERVING = TrainingRecipe(
    "serving", (BASELINE_FOREST, BASELINE_BOOSTED), balancing="random"
)

# Recipes used by the experiments.
CONTEST = TrainingRecipe(
    "contest",
    (TUNED_LOGISTIC, TUNED_FOREST, SUBSAMPLED_BOOSTED),
    balancing="smote",
    scale_first=False,
)

TREE_VOTE = TrainingRecipe(
    "tree-vote",
    (replace(TUNED_FOREST, by_tree=True), SUBSAMPLED_BOOSTED),
    balancing="smote",
    scale_first=False,
)

UNTUNED = TrainingRecipe(
    "untuned", (BASELINE_LOGISTIC, BASELINE_FOREST, BASELINE_BOOSTED)
)

# Interim model to serve until an ensemble is deployed. Trains in seconds, predicts in microseconds.
STARTER = TrainingRecipe("starter", (BASELINE_LOGISTIC,))
