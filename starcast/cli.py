"""Train, run and maintain a rating prediction model."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starcast.cluster import new_scratch_path, scratch_scope, session_builder
from starcast.operators.tuning import FACTOR_GRID, TREE_GRID
from starcast.plans import evaluate, ingest, retrain, score, train, tune
from starcast.queries import (
    baselines,
    deliveries,
    ensemble,
    exploration,
    factors,
    features,
    streams,
    trees,
)
from starcast.queries.workspace import DEFAULT_OPTIONS, Options
from starcast.settings import EnsembleSettings, FactorSettings, TreeSettings
from starcast.sources.feature_store import FeatureStore
from starcast.sources.inputs import DataFolder, Layout
from starcast.sources.model_store import ModelFolder

REPORTS = {
    name: function
    for module in (
        baselines,
        deliveries,
        ensemble,
        exploration,
        factors,
        features,
        streams,
        trees,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_PREVIEW_ROWS = 100


def _show_all(df: DataFrame) -> None:
    """Collect and print all rows. Only for results whose size is bounded by the settings."""
    print(df.toArrow().to_pandas().to_string(index=False))


def _layout_from_args(args: argparse.Namespace) -> Layout:
    return Layout(dict(args.file), dict(args.json_key))


def _open_data_folder(spark: SparkSession, args: argparse.Namespace) -> DataFolder:
    return DataFolder(spark, args.data, _layout_from_args(args))


def _build_feature_store(data: DataFolder, args: argparse.Namespace) -> FeatureStore:
    folder = new_scratch_path(data.spark, "features")
    return FeatureStore.build(data.businesses(), folder, args.settings.embedding)


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train an ensemble, or resume an interrupted run, and print its error metrics."""
    settings = args.settings
    if args.winners:
        settings = tune.winning_settings(spark, args.model, settings)
    run = train.train(
        _open_data_folder(spark, args),
        args.model,
        settings,
        args.as_of,
        not args.restart,
    )
    _show_all(
        run.version.report("fold_metrics").read().orderBy("member", "family", "split")
    )
    _show_all(run.version.report("blend_sweep").read().orderBy("step"))


def _train_trees(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a single tree model on all ratings."""
    data = _open_data_folder(spark, args)
    store = _build_feature_store(data, args)
    train.train_tree_model(data, store, args.tree_model, args.settings.tree, args.as_of)


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the error of each saved model or ensemble member on a file of labelled pairs."""
    _show_all(
        evaluate.evaluate(
            _open_data_folder(spark, args), args.labelled, args.models, args.as_of
        )
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Predict a rating for every pair in a file and write the predictions as CSV."""
    score.score(
        _open_data_folder(spark, args),
        args.pairs,
        args.output,
        args.model,
        args.as_of,
        args.single_file,
    )


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the ensemble's error and error distribution on a file of labelled pairs."""
    _show_all(
        score.validate(
            _open_data_folder(spark, args), args.labelled, args.model, args.as_of
        )
    )


def _retrain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a new model version that includes a new data batch, and compare it to the current one."""
    delivery = retrain.Delivery(
        args.ratings, args.users, args.businesses, args.destination
    )
    previous_version = ModelFolder(spark, args.model).current()
    _show_all(
        retrain.retrain(
            _open_data_folder(spark, args),
            delivery,
            previous_version,
            args.model,
            args.as_of,
        )
    )


def _tune(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cross-validate a model family's grid, save and print all candidates, and save the best one."""
    data, (tree_grid, factor_grid) = _open_data_folder(spark, args), args.grid
    if args.family == "factors":
        search = tune.search_factors(
            data, args.model, factor_grid, args.settings.factor
        )
        _show_all(search.candidates.orderBy("mean_rmse"))
    else:
        store = _build_feature_store(data, args)
        base_settings = args.settings.tree
        search = tune.search_trees(
            data, store, args.model, tree_grid, base_settings, args.as_of
        )
        _show_all(search.candidates.orderBy("mean_mse"))


def _adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run and save both grid searches, then train the ensemble with the best hyperparameters."""
    _show_all(
        tune.adopt_winners(
            _open_data_folder(spark, args),
            args.model,
            *args.grid,
            args.settings,
            args.as_of,
        )
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a source file into a typed table, quarantine invalid records and print the counts."""
    ingest_fn, *extra_args = {
        "ratings": (ingest.ingest_ratings,),
        "pairs": (ingest.ingest_pairs,),
        "users": (ingest.ingest_users, dict(args.json_key)),
        "businesses": (ingest.ingest_businesses, dict(args.json_key)),
    }[args.kind]
    _show_all(
        ingest_fn(spark, args.source, args.destination, *extra_args)
        .outcomes()
        .groupBy("status")
        .count()
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in report and either print a preview or write the full result as Parquet."""
    tree_grid, factor_grid = args.grid
    options = Options(
        settings=args.settings,
        tree_grid=tree_grid,
        factor_grid=factor_grid,
        model_dir=args.model,
        as_of=args.as_of,
        layout=_layout_from_args(args),
    )
    report_df = REPORTS[args.name](spark, args.data, options)
    if args.output:
        report_df.write.parquet(args.output)
    else:
        report_df.show(_PREVIEW_ROWS, truncate=False)


def _assignment(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _settings(text: str) -> EnsembleSettings:
    try:
        return EnsembleSettings.from_dict(json.loads(text))
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _grids(text: str) -> list[dict]:
    """Parse JSON into tree and factor parameter grids. Each defaults to its full grid if empty."""
    param_values = json.loads(text)
    grids = [
        {
            field.name: param_values[field.name]
            for field in fields(settings_cls)
            if field.name in param_values
        }
        for settings_cls in (TreeSettings, FactorSettings)
    ]
    if unknown_params := set(param_values).difference(*grids):
        raise argparse.ArgumentTypeError(
            f"no such setting: {', '.join(sorted(unknown_params))}"
        )
    return [
        grid or default_grid
        for grid, default_grid in zip(grids, (TREE_GRID, FACTOR_GRID))
    ]


_KEY_VALUE_OPTION = {"type": _assignment, "action": "append", "default": []}

_ARGUMENTS = {
    "data": {
        "help": "folder with ratings.*, user_profiles.*, business_profiles.* and so on"
    },
    "pairs": {"help": "CSV of user_id,business_id, with a header"},
    "labelled": {"help": "CSV of user_id,business_id,stars"},
    "output": {"help": "where the predictions go"},
    "ratings": {"help": "delivered rating lines"},
    "users": {"help": "delivered user profiles"},
    "businesses": {"help": "delivered business profiles"},
    "source": {"help": "the delivered file or folder"},
    "destination": {"help": "folder for the accepted records and the quarantine"},
    "models": {
        "nargs": "+",
        "help": "folders of ensembles, tree models or factor models",
    },
    "tree_model": {"help": "folder for the tree model"},
    "kind": {"choices": ["ratings", "pairs", "users", "businesses"]},
    "family": {"choices": ["trees", "factors"]},
    "name": {
        "choices": sorted(REPORTS),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "--model": {"default": "model", "help": "the model folder (default: %(default)s)"},
    "--as-of": {
        "type": date.fromisoformat,
        "help": "last day of tenure (default: today; 2020-01-01 in reports)",
    },
    "--settings": {
        "type": _settings,
        "default": "{}",
        "help": 'JSON such as {"tree": {"trees": 100}}',
    },
    "--grid": {
        "type": _grids,
        "default": "{}",
        "help": 'JSON such as {"max_depth": [3, 5], "passes": [5, 20]} (default: the full grids)',
    },
    "--winners": {
        "action": "store_true",
        "help": "use the winners of the two saved searches",
    },
    "--file": {
        **_KEY_VALUE_OPTION,
        "metavar": "INPUT=NAME",
        "help": "another file name for an input",
    },
    "--json-key": {
        **_KEY_VALUE_OPTION,
        "metavar": "FIELD=KEY",
        "help": "another JSON key for a field",
    },
    "--restart": {
        "action": "store_true",
        "help": "start a new version even if one could be resumed",
    },
    "--single-file": {
        "action": "store_true",
        "help": "write one file instead of a folder of parts",
    },
    "--output": {"help": "a new folder for the result"},
}

_DATA_OPTIONS = ["--as-of", "--file", "--json-key"]
_SEARCH_OPTIONS = ["--model", "--grid", "--settings", *_DATA_OPTIONS]

_COMMANDS: dict[str, tuple[Callable, list[str]]] = {
    "train": (
        _train,
        ["data", "--model", "--settings", "--winners", "--restart", *_DATA_OPTIONS],
    ),
    "train-trees": (_train_trees, ["data", "tree_model", "--settings", *_DATA_OPTIONS]),
    "score": (
        _score,
        ["data", "pairs", "output", "--model", "--single-file", *_DATA_OPTIONS],
    ),
    "validate": (_validate, ["data", "labelled", "--model", *_DATA_OPTIONS]),
    "evaluate": (_evaluate, ["data", "labelled", "models", *_DATA_OPTIONS]),
    "retrain": (
        _retrain,
        [
            "data",
            "ratings",
            "users",
            "businesses",
            "destination",
            "--model",
            *_DATA_OPTIONS,
        ],
    ),
    "tune": (_tune, ["family", "data", *_SEARCH_OPTIONS]),
    "adopt": (_adopt, ["data", *_SEARCH_OPTIONS]),
    "ingest": (_ingest, ["kind", "source", "destination", "--json-key"]),
    "report": (_report, ["name", "data", "--output", *_SEARCH_OPTIONS]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="starcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.choices["report"].set_defaults(
        model=DEFAULT_OPTIONS.model_dir, as_of=DEFAULT_OPTIONS.as_of
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starcast").setLevel(logging.INFO)
    with scratch_scope():
        args.run(
            SparkSession.getActiveSession() or session_builder().getOrCreate(), args
        )
