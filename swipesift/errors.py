"""Exceptions reported to the user as one-sentence error messages."""


class SwipesiftError(Exception):
    """Base class for the library's expected errors."""


class InputError(SwipesiftError):
    """An input is missing, incomplete or lacks a required column."""


class TrainingDataError(SwipesiftError):
    """The training data is insufficient for the requested model or folds."""


class ConfigurationError(SwipesiftError):
    """The Spark session is missing a required setting."""
