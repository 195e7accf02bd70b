"""Lightweight classifier configurations for testing the surrounding pipeline stages."""

from swipesift.modelling.classifiers import (
    Forest,
    GradientBoosting,
    Logistic,
    WeightedBoosting,
)

CLASSIFIERS = (
    Logistic(max_iterations=15),
    Forest(trees=8, max_depth=5, max_features="all"),
    GradientBoosting(trees=3),
    WeightedBoosting(trees=3),
)
LOGISTIC, FOREST, GRADIENT_BOOSTING, WEIGHTED_BOOSTING = CLASSIFIERS
