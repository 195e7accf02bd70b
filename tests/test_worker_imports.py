"""Tests for the modules a Python worker imports for training and scoring."""

import subprocess
import sys
from pathlib import Path

import swipesift


def test_learners_do_not_import_mllib_or_pandas():
    code = "import sys; from swipesift.modelling import boosting, forest, logistic; "
    command = [sys.executable, "-c", code + "print(*sys.modules)"]
    stdout = subprocess.check_output(
        command, cwd=Path(swipesift.__file__).parents[1], text=True
    )
    assert not {"pyspark.ml", "pandas"} & set(stdout.split())
