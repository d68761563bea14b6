"""Command-line interface with a subcommand for each stage, workflow and deployment job.

Each command is a function that takes the Spark session and parsed arguments; its docstring is used
as the help text. Commands print their output path or result, and exit with status 1 on a
``RiskflowError`` or ``ValueError``.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow import settings
from riskflow.errors import RiskflowError
from riskflow.models.families import FAMILIES
from riskflow.operators import registry
from riskflow.plans import all_runs, deployment, detectors, stages, training
from riskflow.plans.run_folder import RunFolder
from riskflow.plans.tracking import TrackingStore
from riskflow.plans.workflows import Sources, Workflow
from riskflow.queries.catalog import build_catalog
from riskflow.session import build_session
from riskflow.settings import BoostingSettings, ForestSettings, Settings
from riskflow.sources import run_files
from riskflow.sources.flat_tables import load_keyed
from riskflow.sources.formats import load_required
from riskflow.sources.tables import Tables
from riskflow.streaming import monitoring, production, retraining, serving

log = logging.getLogger(__name__)

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], object]

_FORMATS = ("parquet", "csv", "json", "orc")
_REGISTRY_TABLES = ("tracking_runs", "run_metrics", "model_versions", "stored_models")

# Source table for each streaming job.
_STREAM_INPUTS = {
    "score": "prod_items",
    "ingest": "prod_items",
    "training-table": "prod_items",
    "scaler": "prod_items",
    "retrain": "prod_items",
    "serve": "serving_requests",
    "daily-metrics": "score_log",
    "review-queues": "score_log",
    "flip-alerts": "score_log",
    "run-metrics": "run_metrics",
}


def _cap(text: str) -> int | None:
    return int(text) if text.strip() else None


_OPTIONS: dict[str, dict[str, Any]] = {
    "name": {
        "choices": build_catalog(),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "job": {"choices": _STREAM_INPUTS},
    "--root": {"required": True, "help": "the folder that holds all run folders"},
    "--run": {"required": True, "help": "the name of this run"},
    "--source": {"required": True, "help": "the table to take in"},
    "--source-format": {"choices": _FORMATS, "default": "parquet"},
    "--raw-format": {
        "choices": _FORMATS,
        "default": "csv",
        "help": "format of the run's copy",
    },
    "--output-format": {"choices": _FORMATS, "default": Settings.output_format},
    "--files": {"required": True, "nargs": "+", "help": "CSV files of encoded rows"},
    "--base": {"required": True, "help": "the gold training table"},
    "--items": {"required": True, "help": "the production store"},
    "--requests": {"required": True, "help": "the table of scoring requests"},
    "--detectors": {
        "required": True,
        "help": "a tracking store or model table with the detectors",
    },
    "--trusted-labels": {
        "help": "audited labels, to tune the number of suspects against"
    },
    "--tracking": {
        "required": True,
        "help": "the tracking store: run log, models and registry",
    },
    "--registry": {
        "required": True,
        "help": "a tracking store, or a folder of standard tables",
    },
    "--tables": {"required": True, "help": "a folder of the standard tables"},
    "--output": {"required": True, "help": "the folder to write to"},
    "--save-to": {
        "help": "a new Parquet folder for the result; without it, a few rows are shown"
    },
    "--max-items": {
        "type": _cap,
        "help": "most items to fetch; empty or absent means all",
    },
    "--replay-ratio": {"type": float, "default": settings.REPLAY_RATIO},
    "--shuffle": {
        "action": "store_true",
        "help": "write the rows in a seeded random order",
    },
    "--quarantine": {
        "action": "store_true",
        "help": "leave out the label check's suspects",
    },
    "--until": {"default": "register", "help": "the last stage to run"},
    "--family": {"required": True, "choices": FAMILIES},
    "--experiment": {"default": settings.EXPERIMENT},
    "--seed": {"type": int, "default": settings.SEED},
    "--test-share": {"type": float, "default": settings.TEST_SHARE},
    "--trees": {"type": int, "default": ForestSettings.trees},
    "--forest-samples": {"type": int, "help": "let the trees share this many samples"},
    "--forest-rows": {"type": int, "default": ForestSettings.max_labelled_rows},
    "--forest-depth": {"type": int, "default": ForestSettings.max_depth},
    "--rounds": {"type": int, "default": BoostingSettings.rounds},
    "--boosting-depth": {"type": int, "default": BoostingSettings.max_depth},
    "--boosting-rows": {"type": int, "default": BoostingSettings.max_labelled_rows},
    "--model-name": {"default": settings.MODEL_NAME},
    "--version": {"type": int, "default": settings.SERVED_VERSION},
    "--pattern": {"default": "*.csv", "help": "read the files whose names match this"},
    "--folder": {
        "default": run_files.RAW_FOLDER,
        "help": "copy the files below this folder",
    },
    "--suffix": {"default": ".csv", "help": "copy the files whose names end in this"},
    "--min-items": {
        "type": int,
        "default": settings.RETRAINING_ITEM_CAP,
        "help": "to retrain on",
    },
    "--interval": {
        "help": "poll this often, as in '1 minute'; else stop when all input is done"
    },
}
_RUN_OPTIONS = "--root --run"
_TRAINING_OPTIONS = """--experiment --seed --test-share --trees --forest-samples --forest-depth
    --forest-rows --rounds --boosting-depth --boosting-rows"""
_WORKFLOW_OPTIONS = f"""{_RUN_OPTIONS} --base --source-format --raw-format --detectors --trusted-labels --tracking
    --output-format --quarantine --until {_TRAINING_OPTIONS}"""
_VERSION_OPTIONS = "--registry --model-name --version"

_commands: list[tuple[Command, list[str], dict[str, Any]]] = []


def command(options: str = "", **defaults: Any) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name.

    ``options`` lists keys of ``_OPTIONS``; wrap a key in [brackets] to make it optional.
    """

    def decorator(func: Command) -> Command:
        _commands.append((func, options.split(), defaults))
        return func

    return decorator


@command(f"{_RUN_OPTIONS} --source --source-format --raw-format")
def land(spark: SparkSession, args: Options) -> str:
    """Copy the gold table into a run's folder."""
    return stages.land(
        _get_run_folder(spark, args), args.source, args.source_format, args.raw_format
    ).path()


@command(f"{_RUN_OPTIONS} --source --source-format --raw-format", source_format="csv")
def land_new(spark: SparkSession, args: Options) -> str:
    """Ingest a flat production export as a run's new data."""
    run_folder = _get_run_folder(spark, args)
    return stages.land_new_data(
        run_folder, args.source, args.source_format, args.raw_format
    ).path()


@command(f"{_RUN_OPTIONS} --items --max-items --raw-format")
def fetch(spark: SparkSession, args: Options) -> str:
    """Load production store items as a run's new data, conforming them to the schema."""
    return stages.fetch(
        _get_run_folder(spark, args), args.items, args.max_items, args.raw_format
    ).path()


@command(f"{_RUN_OPTIONS} --replay-ratio --seed --shuffle --output-format")
def merge(spark: SparkSession, args: Options) -> str:
    """Replace a run's base data with its new rows plus a replay sample of historical rows."""
    run_folder = _get_run_folder(spark, args)
    return stages.merge(
        run_folder, args.replay_ratio, args.seed, args.shuffle, args.output_format
    ).path()


@command(f"--source --source-format --tracking {_TRAINING_OPTIONS}")
def publish_detectors(spark: SparkSession, args: Options) -> str:
    """Learn the label check's two detectors from labelled rows, for a tracking store."""
    labelled_df = stages.load_conformed(spark, args.source, args.source_format)
    detectors.publish(
        labelled_df, TrackingStore(spark, args.tracking), _build_settings(args)
    )
    return args.tracking


@command(f"{_RUN_OPTIONS} --detectors --trusted-labels --output-format")
def check(spark: SparkSession, args: Options) -> str:
    """Write the rows in a run's base data with suspected label flips."""
    run_folder = _get_run_folder(spark, args)
    trusted_labels_path = args.trusted_labels
    return stages.check(
        run_folder, args.detectors, trusted_labels_path, file_format=args.output_format
    ).path()


@command(f"{_RUN_OPTIONS} --quarantine --output-format")
def preprocess(spark: SparkSession, args: Options) -> str:
    """Clean, encode and scale a run's base data."""
    return stages.preprocess(
        _get_run_folder(spark, args), args.quarantine, args.output_format
    ).path()


@command(f"{_RUN_OPTIONS} --files")
def land_preprocessed(spark: SparkSession, args: Options) -> str:
    """Import externally encoded CSV files as a run's preprocessed data, ready for training."""
    encoded_df = load_keyed(spark, args.files, "csv")
    return stages.import_preprocessed(
        _get_run_folder(spark, args), encoded_df, ", ".join(args.files)
    ).path()


@command(f"{_RUN_OPTIONS} --tracking --seed --test-share")
def record_datasets(spark: SparkSession, args: Options) -> str:
    """Split a run's preprocessed rows into train and test sets and add both to the dataset log."""
    split_settings = Settings(seed=args.seed, test_share=args.test_share)
    tracking = TrackingStore(spark, args.tracking)
    return training.record_datasets(
        _get_run_folder(spark, args), tracking, split_settings
    ).path()


@command(f"{_RUN_OPTIONS} --family [--tracking] {_TRAINING_OPTIONS}")
def train(spark: SparkSession, args: Options) -> str:
    """Train, evaluate and save one model family on a run's preprocessed rows."""
    tracking = TrackingStore(spark, args.tracking) if args.tracking else None
    return training.train(
        _get_run_folder(spark, args), args.family, _build_settings(args), tracking
    ).path()


@command("--tracking --experiment", experiment=None)
def register(spark: SparkSession, args: Options) -> str:
    """Register the better of the two latest models for the given experiment (default: all)."""
    tracking = TrackingStore(spark, args.tracking)
    runs_df = tracking.read("tracking_runs")
    if args.experiment is not None:
        runs_df = runs_df.filter(F.col("experiment_name") == args.experiment)
    registration = tracking.register_winners(runs_df, tracking.read("run_metrics"))
    registration.require_success()
    return registration.entry.path("decisions")


@command(_WORKFLOW_OPTIONS, raw_format=Settings.raw_format)
def training_workflow(spark: SparkSession, args: Options) -> DataFrame | str:
    """Run or resume the workflow: land, check, preprocess, train both families, register the best."""
    return _run_workflow(spark, args, items=None)


@command(
    f"{_WORKFLOW_OPTIONS} --items --max-items --replay-ratio",
    raw_format=Settings.raw_format,
    replay_ratio=Settings.replay_ratio,
)
def retraining_workflow(spark: SparkSession, args: Options) -> DataFrame | str:
    """Run the training workflow on production rows plus a replay sample of historical rows."""
    replay_options = {"max_items": args.max_items, "replay_ratio": args.replay_ratio}
    return _run_workflow(spark, args, args.items, **replay_options)


@command("--tracking --tables")
def adopt(spark: SparkSession, args: Options) -> str:
    """Copy an existing run log, registry and models into a tracking store."""
    TrackingStore(spark, args.tracking).copy_from(
        Tables(spark, args.tables), *_REGISTRY_TABLES
    )
    return args.tracking


@command(_VERSION_OPTIONS)
def gate(spark: SparkSession, args: Options) -> str:
    """Print a model version's registry record, or fail if the version is not servable."""
    versions_df = deployment.open_registry(spark, args.registry).read("model_versions")
    record = registry.require_ready(versions_df, args.model_name, args.version)
    return json.dumps(record.asDict(), default=str, ensure_ascii=False)


@command(f"{_VERSION_OPTIONS} --items --output")
def score(spark: SparkSession, args: Options) -> str:
    """Score the production store with a registered model version."""
    items = load_required(spark, args.items)
    model_store = deployment.open_registry(spark, args.registry)
    scores = deployment.score_production(
        items, model_store, args.model_name, args.version, args.output
    )
    return scores.path()


@command("--registry --requests --output")
def serve(spark: SparkSession, args: Options) -> str:
    """Process a table of scoring requests, writing rejected requests separately."""
    model_store = deployment.open_registry(spark, args.registry)
    return deployment.serve(
        load_required(spark, args.requests), model_store, args.output
    ).path()


@command("--root --pattern --output")
def index_files(spark: SparkSession, args: Options) -> str:
    """Load the text files from all run folders into a new table of lines for file audits."""
    run_files.read_run_file_lines(spark, args.root, args.pattern).write.parquet(
        args.output
    )
    return args.output


@command("--source --output --folder --suffix")
def copy_files(spark: SparkSession, args: Options) -> str:
    """Copy each run's matching text files from a table of lines to another store."""
    lines_df = load_required(spark, args.source)
    return all_runs.copy_files(lines_df, args.output, args.folder, args.suffix).path()


@command(
    "job --tables --output [--tracking] --model-name --version --interval --min-items"
)
def stream(spark: SparkSession, args: Options) -> str:
    """Start or restart a streaming job. Models load from --tracking if set, otherwise --tables."""
    tables = Tables(spark, args.tables)
    job = _build_stream_job(spark, args, tables)
    stream_df = tables.stream(_STREAM_INPUTS[args.job])
    if isinstance(job, monitoring.FlipAlerts):
        stream_df = job.interleave(stream_df, tables.stream("trusted_labels"))
    job.start(stream_df, args.interval).awaitTermination()
    return args.output


@command("name --tables --save-to")
def query(spark: SparkSession, args: Options) -> DataFrame | str:
    """Run a predefined query against a folder of standard tables."""
    result_df = build_catalog()[args.name](spark, args.tables)
    if args.save_to is None:
        return result_df
    result_df.write.parquet(args.save_to)
    return args.save_to


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("riskflow", description=__doc__.splitlines()[0])
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for func, options, defaults in _commands:
        name = func.__name__.replace("_", "-")
        help_text = inspect.getdoc(func)
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for option in options:
            flag = option.strip("[]")
            overrides = {} if flag == option else {"required": False}
            subparser.add_argument(flag, **_OPTIONS[flag] | overrides)
        subparser.set_defaults(command=func, **defaults)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskflow").setLevel(logging.INFO)
    try:
        result = args.command(SparkSession.getActiveSession() or build_session(), args)
    except (RiskflowError, ValueError) as error:
        log.error("%s", error)
        return 1
    if isinstance(result, DataFrame):
        result.show()
    else:
        print(result)
    return 0


def _get_run_folder(spark: SparkSession, args: Options) -> RunFolder:
    return RunFolder(spark, args.root, args.run)


def _build_settings(args: Options, **extra_settings: Any) -> Settings:
    num_samples = args.forest_samples and min(args.forest_samples, args.trees)
    return Settings(
        experiment=args.experiment,
        seed=args.seed,
        test_share=args.test_share,
        forest=ForestSettings(
            args.trees, num_samples, args.forest_depth, args.forest_rows
        ),
        boosting=BoostingSettings(
            args.rounds, args.boosting_depth, max_labelled_rows=args.boosting_rows
        ),
        **extra_settings,
    )


def _run_workflow(
    spark: SparkSession, args: Options, items: str | None, **extra_settings: Any
) -> DataFrame | str:
    sources = Sources(
        args.base, args.detectors, items, args.trusted_labels, args.source_format
    )
    formats = {"raw_format": args.raw_format, "output_format": args.output_format}
    run_settings = _build_settings(
        args, quarantine=args.quarantine, **formats, **extra_settings
    )
    tracking = TrackingStore(spark, args.tracking)
    workflow = Workflow(
        spark, args.root, args.run, sources, tracking, run_settings
    ).run(args.until)
    return workflow.summary() if workflow.registration else workflow.folder.path


def _build_stream_job(spark: SparkSession, args: Options, tables: Tables):
    model_store = TrackingStore(spark, args.tracking) if args.tracking else tables
    match args.job:
        case "score":
            return production.Scorer(
                spark, args.output, model_store, args.model_name, args.version
            )
        case "ingest":
            return production.Ingestion(spark, args.output)
        case "training-table":
            return production.TrainingTable(
                spark, args.output, tables.read("base_applications")
            )
        case "scaler":
            return production.RunningScaler(
                spark, args.output, tables.read("base_applications")
            )
        case "retrain":
            if not args.tracking:
                raise ValueError(
                    "retraining needs a tracking store to register its winners in"
                )
            sources = Sources(
                tables.path("base_applications"), tables.path("stored_models")
            )
            return retraining.SelfRetrainingScorer(
                spark, args.output, sources, model_store, args.min_items, args.version
            )
        case "serve":
            return serving.Endpoint(spark, args.output, model_store)
        case "daily-metrics":
            return monitoring.DailyMetrics(spark, args.output)
        case "review-queues":
            return monitoring.ReviewQueues(spark, args.output)
        case "flip-alerts":
            return monitoring.FlipAlerts(spark, args.output)
        case _:
            return monitoring.CurrentMetrics(spark, args.output)
