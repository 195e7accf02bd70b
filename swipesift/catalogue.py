"""Registry of built-in queries by name. Each takes a SparkSession and a data directory path."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from swipesift.analysis import queries as analysis
from swipesift.evaluation import queries as evaluation
from swipesift.features import queries as features
from swipesift.modelling import queries as modelling
from swipesift.plans import queries as plans
from swipesift.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (features, analysis, modelling, evaluation, plans, streaming)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
