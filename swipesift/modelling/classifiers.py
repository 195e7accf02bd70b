"""Hyperparameters and batched training for the four classifier types."""

import math
from abc import ABC, abstractmethod
from collections.abc import Hashable, Sequence
from dataclasses import dataclass
from typing import ClassVar, Self

from swipesift.modelling.balancing import ClassCounts
from swipesift.modelling.boosting import BoostingParams, fit_boosted
from swipesift.modelling.fitted import BoostedTrees, Fitted, FittedForest, LinearModel
from swipesift.modelling.forest import ForestParams, fit_forests
from swipesift.modelling.logistic import ElasticNetParams, fit_logistic
from swipesift.modelling.training_set import TrainingSet

# Default number of quantiles used as candidate split points for a numeric feature.
SPLIT_POINTS = 64

# Depth limit for a forest with no `max_depth`, matching MLlib's limit.
_MAX_TREE_DEPTH = 30

FittedModels = dict[tuple[int, int], Fitted]


@dataclass(frozen=True)
class Classifier(ABC):
    """The hyperparameters of an untrained classifier."""

    name: ClassVar[str]
    model_type: ClassVar[type[Fitted]]

    @property
    def cohort(self) -> Hashable:
        """Grouping key: classifiers with the same key share their passes over the data."""
        return self.name

    @property
    def n_states(self) -> int:
        """Number of states held per row at any one time during training."""
        return 1

    @classmethod
    @abstractmethod
    def fit_together(
        cls, datasets: Sequence[TrainingSet], classifiers: Sequence[Self], seed: int
    ) -> FittedModels:
        """Train each classifier on each dataset, keying the models by their two list indices."""


@dataclass(frozen=True)
class Logistic(Classifier):
    """Class-balanced logistic regression; `c` is the inverse regularisation strength."""

    name = "logistic_regression"
    model_type = LinearModel

    c: float = 1.0
    penalty: str = "l2"
    max_iterations: int = 1000
    tolerance: float = 1e-6

    @classmethod
    def fit_together(
        cls, datasets: Sequence[TrainingSet], classifiers: Sequence[Self], seed: int
    ) -> FittedModels:
        return fit_logistic(datasets, [clf._problem() for clf in classifiers])

    def _problem(self) -> ElasticNetParams:
        l1, l2 = {"l1": (1 / self.c, 0.0), "l2": (0.0, 1 / self.c)}[self.penalty]
        return ElasticNetParams(l1, l2, self.max_iterations, self.tolerance)


@dataclass(frozen=True)
class Forest(Classifier):
    """A class-balanced random forest.

    The default `max_depth` bounds the model size regardless of row count. None means a depth of 30.
    """

    name = "random_forest"
    model_type = FittedForest

    trees: int = 100
    max_depth: int | None = 15
    min_split: int = 2
    min_leaf: int = 1
    max_features: str = "sqrt"
    split_points: int = SPLIT_POINTS

    @property
    def cohort(self) -> Hashable:
        return self.name, self.split_points

    @property
    def n_states(self) -> int:
        return self.trees

    @classmethod
    def fit_together(
        cls, datasets: Sequence[TrainingSet], classifiers: Sequence[Self], seed: int
    ) -> FittedModels:
        params = [clf._recipe(datasets[0].n_inputs) for clf in classifiers]
        return fit_forests(datasets, params, classifiers[0].split_points, seed)

    def _recipe(self, n_inputs: int) -> ForestParams:
        subset_sizes = {
            "sqrt": math.sqrt(n_inputs),
            "log2": math.log2(n_inputs),
            "all": n_inputs,
        }
        n_candidates = max(1, math.ceil(subset_sizes[self.max_features]))
        depth = self.max_depth or _MAX_TREE_DEPTH
        return ForestParams(
            self.trees, depth, self.min_split, self.min_leaf, n_candidates
        )


@dataclass(frozen=True)
class _Boosting(Classifier):
    model_type = BoostedTrees

    trees: int = 100
    learning_rate: float = 0.1
    max_depth: int = 3
    row_share: float = 1.0
    split_points: int = SPLIT_POINTS

    @property
    def cohort(self) -> Hashable:
        return "boosting", self.split_points

    @classmethod
    def fit_together(
        cls, datasets: Sequence[TrainingSet], classifiers: Sequence[Self], seed: int
    ) -> FittedModels:
        params = [
            [clf._recipe(data.counts) for clf in classifiers] for data in datasets
        ]
        return fit_boosted(datasets, params, classifiers[0].split_points, seed)

    def _recipe(self, counts: ClassCounts) -> BoostingParams:
        return BoostingParams(
            self.trees, self.learning_rate, self.max_depth, self.row_share
        )


@dataclass(frozen=True)
class GradientBoosting(_Boosting):
    """Gradient-boosted trees with logistic loss and no class weights.

    Splitting a node requires `min_split` of the tree's sampled rows; a leaf requires `min_leaf`.
    """

    name = "gradient_boosting"

    min_split: int = 2
    min_leaf: int = 1

    def _recipe(self, counts: ClassCounts) -> BoostingParams:
        return (
            super()
            ._recipe(counts)
            ._replace(min_split=self.min_split, min_leaf=self.min_leaf)
        )


@dataclass(frozen=True)
class WeightedBoosting(_Boosting):
    """Boosted trees with up-weighted frauds, row and column subsampling, and a minimum split gain.

    `min_leaf_weight` is the minimum total row weight in a leaf, and `min_gain` the minimum estimated
    reduction in total loss for a split. Rows and features are resampled for every tree.
    """

    name = "weighted_boosting"

    row_share: float = 0.8
    column_share: float = 0.8
    min_leaf_weight: int = 1
    min_gain: float = 0.0
    weigh_frauds: bool = True

    def _recipe(self, counts: ClassCounts) -> BoostingParams:
        base_params = super()._recipe(counts)
        return base_params._replace(
            column_share=self.column_share,
            min_leaf=self.min_leaf_weight,
            min_gain=self.min_gain,
            fraud_weight=counts.positive_weights().fraud if self.weigh_frauds else 1.0,
        )


@dataclass(frozen=True)
class ReviewableBoosting(_Boosting):
    """Unweighted boosted trees whose statistics can all be recomputed from the training data.

    With g and h as the summed gradient and Hessian of the loss, each child of a split needs an h of
    at least `min_curvature`, and the split must raise the summed g**2 / (h + 1) by `min_score_gain`.
    The defaults are the tuned hyperparameters from the model study.
    """

    name = "reviewable_boosting"

    trees: int = 50
    learning_rate: float = 0.2
    max_depth: int = 7
    min_curvature: float = 5.0
    min_score_gain: float = 0.2

    @property
    def cohort(self) -> Hashable:
        return self.name, self.split_points

    def _recipe(self, counts: ClassCounts) -> BoostingParams:
        # The smallest quantisation step at which sums over all rows have no rounding error.
        quantum = math.ulp(counts.total)
        constraints = {
            "min_curvature": self.min_curvature,
            "min_gain": self.min_score_gain / 2,
        }
        return super()._recipe(counts)._replace(quantum=quantum, **constraints)


STANDARD_CLASSIFIERS = (Logistic(), Forest(), GradientBoosting(), WeightedBoosting())
TREE_CLASSIFIERS = STANDARD_CLASSIFIERS[1:]
CLASSIFIER_TYPES = {
    clf.name: type(clf) for clf in (*STANDARD_CLASSIFIERS, ReviewableBoosting())
}

# Boosted trees without row or column subsampling, with and without fraud weighting.
UNSAMPLED_BOOSTING = WeightedBoosting(row_share=1.0, column_share=1.0)
PLAIN_BOOSTING = WeightedBoosting(row_share=1.0, column_share=1.0, weigh_frauds=False)
