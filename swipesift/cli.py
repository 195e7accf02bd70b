"""Command-line interface. Each command is a function whose parameters become its options."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from swipesift.analysis.drift import compute_monthly_drift
from swipesift.catalogue import QUERIES
from swipesift.errors import InputError, SwipesiftError
from swipesift.features.row_level import with_row_features
from swipesift.modelling.balancing import LEGIT_PER_FRAUD, SEED
from swipesift.modelling.cascade import CascadeSettings
from swipesift.modelling.folds import SEARCH_FOLDS, WALK_FORWARD_FOLDS, ExpandingFolds
from swipesift.modelling.inputs import ModelInputs
from swipesift.plans import (
    exploration,
    feedback,
    ingestion,
    publishing,
    raw_files,
    scoring,
    screening,
    stages,
    studies,
    tuning,
)
from swipesift.plans.feature_store import CardFeatureTable
from swipesift.session import build_session
from swipesift.sources import schemas
from swipesift.sources.csv_files import write_csv
from swipesift.sources.tables import (
    read_feature_list,
    read_input,
    read_transactions,
    stream_input,
)
from swipesift.sources.versions import OutputFolder
from swipesift.sources.workspace import temporary_scratch
from swipesift.streaming.landing import Landing
from swipesift.streaming.monitoring import ModelMonitor
from swipesift.streaming.scoring import LiveScoring
from swipesift.streaming.spending import CardStatistics, OutlierAlerts, ProfiledJob
from swipesift.streaming.velocity import VelocityAlerts
from swipesift.streaming.volume import HourlyVolume

STREAM_JOBS = {
    "land": Landing,
    "hourly-volume": HourlyVolume,
    "velocity-alerts": VelocityAlerts,
    "card-statistics": CardStatistics,
    "outlier-alerts": OutlierAlerts,
    "score": LiveScoring,
    "monitor": ModelMonitor,
}

# argparse settings for each command parameter.
_OPTIONS = {
    "train": {"help": "labelled training file or folder, Parquet or .csv"},
    "test": {"help": "labelled hold-out file or folder, Parquet or .csv"},
    "source": {"help": "input file or folder"},
    "reviews": {"help": "analysts' verdicts"},
    "data": {"help": "folder that holds the tables as NAME.parquet or NAME.csv"},
    "output": {"help": "folder for the results"},
    "processed": {"help": "output folder of `prepare`"},
    "inputs": {"help": "output folder of `transform` or `unscaled-matrix`"},
    "reviewed": {"help": "output folder of `merge-verdicts`"},
    "results": {"help": "output folder of an earlier command"},
    "item": {
        "help": "name of a table or model in it, such as metrics or models/random_forest"
    },
    "features": {"help": "text file with the inputs to use, one name per line"},
    "delivery": {"help": "name under which the rows are merged"},
    "ratio": {"help": "legitimate rows kept per fraud", "type": int},
    "seed": {"help": "seed of all sampling", "type": int},
    "search_folds": {"help": "folds on which settings are compared", "type": int},
    "folds": {"help": "folds of the walk-forward validation", "type": int},
    "test_share": {
        "help": "share of the rows in each of its test blocks",
        "type": Fraction,
    },
    "recall": {
        "help": "share of the training frauds that the screen flags",
        "type": Fraction,
    },
    "every": {"help": "keep running at this interval, such as '30 seconds'"},
    "model": {"help": "kind of model", "choices": list(studies.STUDY_SPACES)},
    "job": {"help": "streaming job", "choices": list(STREAM_JOBS)},
    "name": {
        "help": "as listed by `list-queries`",
        "choices": list(QUERIES),
        "metavar": "NAME",
    },
}


def load(spark: SparkSession, train: str, test: str, output: str) -> None:
    """Load one large CSV file per split into a typed table, numbering each file's records."""
    with OutputFolder(spark, output).new_version() as version:
        raw_files.load({"train": train, "test": test}, version)


def ingest(spark: SparkSession, source: str, output: str) -> None:
    """Ingest a directory of CSV files or a table of raw lines, quarantining invalid records."""
    ingestion.ingest(
        ingestion.read_delivery(spark, source), OutputFolder(spark, output)
    )


def explore(spark: SparkSession, train: str, test: str, output: str) -> None:
    """Write all exploratory analysis tables for the raw files."""
    with OutputFolder(spark, output).new_version() as version:
        version.report(
            "contents",
            exploration.write_report(_read_raw_splits(spark, train, test), version),
        )


def prepare(
    spark: SparkSession,
    train: str,
    test: str,
    output: str,
    ratio: int = LEGIT_PER_FRAUD,
    seed: int = SEED,
) -> None:
    """Derive features, undersample the training set and write both processed tables."""
    with OutputFolder(spark, output).new_version() as version:
        stages.prepare(_read_raw_splits(spark, train, test), version, ratio, seed)


def transform(spark: SparkSession, processed: str, output: str) -> None:
    """Fit scaling and one-hot encoding, and write the model inputs."""
    with OutputFolder(spark, output).new_version() as version:
        stages.transform(OutputFolder(spark, processed).latest(), version)


def train(
    spark: SparkSession,
    inputs: str,
    output: str,
    features: str | None = None,
    seed: int = SEED,
) -> None:
    """Train the four classifiers, evaluate them on the holdout set and select the best."""
    with OutputFolder(spark, output).new_version() as version:
        stages.train(_load_model_inputs(spark, inputs, features), version, seed=seed)


def run(
    spark: SparkSession,
    train: str,
    test: str,
    output: str,
    ratio: int = LEGIT_PER_FRAUD,
    seed: int = SEED,
) -> None:
    """Run the prepare, transform and train stages, resuming after the last completed stage."""
    paths = {"train": train, "test": test}
    stages.run_all(spark, paths, output, ratio=ratio, seed=seed).summary().show(
        vertical=True
    )


def tune(
    spark: SparkSession,
    inputs: str,
    output: str,
    features: str | None = None,
    seed: int = SEED,
    search_folds: int = SEARCH_FOLDS.n_folds,
    folds: int = WALK_FORWARD_FOLDS.n_folds,
    test_share: Fraction = WALK_FORWARD_FOLDS.test_share,
) -> None:
    """Tune hyperparameters for all four models, run walk-forward validation and save the best."""
    fold_plans = {
        "search_plan": ExpandingFolds.even(search_folds),
        "validation_plan": ExpandingFolds(folds, test_share),
    }
    with OutputFolder(spark, output).new_version() as version:
        tuning.tune(
            _load_model_inputs(spark, inputs, features),
            version,
            seed=seed,
            **fold_plans,
        )


def unscaled_matrix(
    spark: SparkSession, train: str, test: str, output: str, seed: int = SEED
) -> None:
    """Write the model inputs without feature scaling."""
    with OutputFolder(spark, output).new_version() as version:
        studies.build_matrix(_read_raw_splits(spark, train, test), version, seed)


def study(
    spark: SparkSession,
    inputs: str,
    output: str,
    model: str = studies.DEFAULT_STUDY,
    features: str | None = None,
    seed: int = SEED,
) -> None:
    """Tune one model by cross-validation and compare it with its untuned baseline."""
    with OutputFolder(spark, output).new_version() as version:
        search_space = studies.STUDY_SPACES[model]
        studies.tune_and_compare(
            _load_model_inputs(spark, inputs, features), version, search_space, seed
        )


def score(
    spark: SparkSession, source: str, results: str, output: str, item: str = "model"
) -> None:
    """Score every row of a raw file, labelled or not, with a saved fraud model."""
    raw_df = read_input(spark, source, schemas.UNLABELLED_TRANSACTIONS)
    with OutputFolder(spark, output).new_version() as version:
        scoring.score_file(
            raw_df, OutputFolder(spark, results).latest().path(item), version
        )


def train_screening(
    spark: SparkSession,
    train: str,
    test: str,
    output: str,
    recall: Fraction = CascadeSettings.recall,
    seed: int = SEED,
) -> None:
    """Train a screening model and a false positive filter; evaluate both on the holdout set."""
    settings = CascadeSettings(recall=recall)
    with OutputFolder(spark, output).new_version() as version:
        screening.train_and_screen(
            _read_raw_splits(spark, train, test), version, settings, seed
        )


def screen(spark: SparkSession, source: str, results: str, output: str) -> None:
    """Classify every row of a raw file with the `train-screening` models and list the alerts."""
    raw_df = read_input(spark, source, schemas.UNLABELLED_TRANSACTIONS)
    with OutputFolder(spark, output).new_version() as version:
        screening.screen_file(
            raw_df, OutputFolder(spark, results).latest().path("cascade"), version
        )


def publish_trees(
    spark: SparkSession, train: str, output: str, seed: int = SEED
) -> None:
    """Fit the study's tuned boosted model and export its trees as a node table."""
    with OutputFolder(spark, output).new_version() as version:
        publishing.publish_trees(
            read_input(spark, train, schemas.TRANSACTIONS), version, seed=seed
        )


def drift(spark: SparkSession, train: str, test: str, output: str) -> None:
    """Report feature drift from the training set for each later month."""
    feature_dfs = map(with_row_features, _read_raw_splits(spark, train, test).values())
    with OutputFolder(spark, output).new_version() as version:
        version.report("drift", compute_monthly_drift(*feature_dfs))


def merge_verdicts(spark: SparkSession, train: str, reviews: str, output: str) -> None:
    """Merge analysts' verdicts into a stored copy of the training table."""
    verdicts_df = read_input(spark, reviews, schemas.REVIEWS)
    reviewed = feedback.ReviewedTable(spark, output)
    reviewed.start_from(read_input(spark, train, schemas.TRANSACTIONS))
    reviewed.merge(verdicts_df)


def retrain(
    spark: SparkSession, reviewed: str, test: str, output: str, seed: int = SEED
) -> None:
    """Retrain on the corrected labels and compare against the previous model."""
    table = feedback.ReviewedTable(spark, reviewed)
    with OutputFolder(spark, output).new_version() as version:
        feedback.retrain(
            table, read_input(spark, test, schemas.TRANSACTIONS), version, seed=seed
        )


def refresh_features(
    spark: SparkSession, source: str, delivery: str, output: str
) -> None:
    """Merge a batch of transactions into the card feature table."""
    transactions = read_input(spark, source, schemas.UNLABELLED_TRANSACTIONS)
    CardFeatureTable(OutputFolder(spark, output)).merge(delivery, transactions)


def stream(
    spark: SparkSession,
    job: str,
    source: str,
    output: str,
    train: str | None = None,
    every: str | None = None,
) -> None:
    """Run a streaming job on a directory of incoming Parquet files."""
    stream_job = STREAM_JOBS[job](spark, output)
    schema = schemas.SCORE_LOG if isinstance(stream_job, ModelMonitor) else schemas.FEED
    stream_df = stream_input(spark, source, schema)
    if isinstance(stream_job, ProfiledJob):
        if train is None:
            raise InputError(f"The job '{job}' needs --train, the cards' history.")
        stream_job.start_from(read_input(spark, train, schemas.TRANSACTIONS))
    stream_job.start(stream_df, every).awaitTermination()


def export(spark: SparkSession, results: str, item: str, output: str) -> None:
    """Export one table from an earlier command as CSV files with headers."""
    csv_dir = f"{output}/{item}.csv"
    write_csv(OutputFolder(spark, results).latest().read(item), csv_dir)
    print(csv_dir)


def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a predefined query; show its first rows, or write it as the table `result`.

    With `output`, the query's models and reports go to a subdirectory named after the query.
    """
    query_fn = QUERIES[name]
    if output is None:
        query_fn(spark, data).show(truncate=40)
        return
    if "output_dir" in inspect.signature(query_fn).parameters:
        query_fn = partial(query_fn, output_dir=f"{output}/{name}")
    with OutputFolder(spark, output).new_version() as version:
        version.report("result", query_fn(spark, data))


COMMANDS = (
    load,
    ingest,
    explore,
    prepare,
    transform,
    train,
    run,
    tune,
    unscaled_matrix,
    study,
    score,
    train_screening,
    screen,
    publish_trees,
    drift,
    merge_verdicts,
    retrain,
    refresh_features,
    stream,
    export,
    query,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = vars(_build_parser().parse_args(argv))
    command, master, log_level = map(options.pop, ("command", "master", "log_level"))
    if command is None:
        for name, query_fn in QUERIES.items():
            print(f"{name:28}{_docstring_summary(query_fn)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("swipesift").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        master, {"spark.log.level": log_level}
    )
    try:
        with temporary_scratch(spark):
            command(spark, **options)
    except SwipesiftError as error:
        print(f"swipesift: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "swipesift", description="Card-fraud analytics on Spark."
    )
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit says so"
    )
    parser.add_argument("--log-level", default="WARN", help="level of Spark's own log")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = _docstring_summary(command)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for param in list(inspect.signature(command).parameters.values())[1:]:
            is_required = param.default is param.empty
            kwargs = {"required": True} if is_required else {"default": param.default}
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}", **kwargs, **_OPTIONS[param.name]
            )
    list_parser = subparsers.add_parser(
        "list-queries", help="List the ready-made queries."
    )
    list_parser.set_defaults(command=None)
    return parser


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _read_raw_splits(
    spark: SparkSession, train: str, test: str
) -> dict[str, DataFrame]:
    return read_transactions(spark, {"train": train, "test": test})


def _load_model_inputs(
    spark: SparkSession, input_dir: str, features: str | None
) -> ModelInputs:
    selected_features = read_feature_list(spark, features) if features else None
    return ModelInputs.load(OutputFolder(spark, input_dir).latest(), selected_features)
