"""Card-fraud analytics on Spark: profiling, features, models, evaluation and live alerts."""

__version__ = "0.1.0"
