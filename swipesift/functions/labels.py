"""Fraud label helpers: 1 is fraud, 0 is legitimate and anything else is unlabelled."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL = "is_fraud"


def is_fraud(label_col: str = LABEL) -> Column:
    """Return true for fraudulent rows."""
    return F.col(label_col) == 1


def is_legit(label_col: str = LABEL) -> Column:
    """Return true for legitimate rows."""
    return F.col(label_col) == 0


def is_labelled(label_col: str = LABEL) -> Column:
    """Return true for rows labelled as either fraudulent or legitimate."""
    return F.col(label_col).isin(0, 1)


def class_counts(label_col: str = LABEL) -> list[Column]:
    """Return aggregate expressions for the class counts `n_frauds` and `n_legit`."""
    return [
        F.count_if(is_fraud(label_col)).alias("n_frauds"),
        F.count_if(is_legit(label_col)).alias("n_legit"),
    ]
