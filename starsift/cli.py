"""Command-line interface with one subcommand per job.

Each command's options are generated from its function's signature and its help text from the docstring, which
keeps the CLI in sync with the Python API.
"""

import argparse
import dataclasses
import inspect
import os
import sys
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import SparkSession

from starsift.jobs import (
    analyse,
    history,
    ingest,
    insights,
    learn,
    load,
    maintain,
    resources,
    update,
)
from starsift.jobs.end_to_end import EndToEndPipeline
from starsift.jobs.results import JobResult
from starsift.operators.collection import DEFAULT_POLICY, CollectionPolicy
from starsift.operators.constraints import ConstraintError
from starsift.plans.catalogue import discover_queries
from starsift.session import build_session
from starsift.sources.database import Database
from starsift.sources.resources import load_analyser
from starsift.sources.store import TableStore
from starsift.sources.tables import read_apps, write_table
from starsift.sources.warehouse import Warehouse
from starsift.streaming import monitors, reviews

MAX_DISPLAY_ROWS = 20
MAX_COLUMN_WIDTH = 60


def run_all(
    spark: SparkSession,
    landed_path: str,
    apps_path: str,
    resources_dir: str,
    output: str,
    stage: Literal["all", "collect", "analyse", "load", "report"] = "all",
    policy: CollectionPolicy = DEFAULT_POLICY,
) -> JobResult:
    """Collect, analyse, load and report. A restart resumes from the first unfinished stage."""
    pipeline = EndToEndPipeline(
        spark, landed_path, apps_path, resources_dir, output, policy
    )
    return pipeline.run(None if stage == "all" else stage)


def check(warehouse: Warehouse, block_on_rating: bool = False) -> JobResult:
    """Validate warehouse constraints, save the violating rows, and fail on any blocking violation."""
    result = maintain.check_constraints(warehouse, block_on_rating)
    verdict = result.reports["verdict"].first()
    if not verdict["passed"]:
        show(result)
        raise ConstraintError(f"Rows break these rules: {verdict['failed']}")
    return result


def export(
    warehouse: Warehouse,
    url: str | None = None,
    user: str | None = None,
    password_variable: str | None = None,
) -> JobResult:
    """Export the warehouse over JDBC, or do a dry run against a private in-memory database if no URL is given.

    The password is read from the named environment variable, never from the command line.
    """
    credentials = {
        "user": user,
        "password": password_variable and os.environ[password_variable],
    }
    database = (
        Database(
            warehouse.spark,
            url,
            {key: value for key, value in credentials.items() if value},
        )
        if url
        else None
    )
    return maintain.export_to_database(warehouse, database)


def train(
    spark: SparkSession,
    target: Literal["sentiment", "theme"],
    analysed_path: str,
    output: str,
    held_out_from: date = learn.HOLDOUT_START_DATE,
) -> JobResult:
    """Train a classifier on reviews before the holdout date, save it and evaluate it on the holdout set."""
    target_config = {"sentiment": learn.SENTIMENT, "theme": learn.THEME}[target]
    return learn.train_classifier(
        spark, analysed_path, output, target_config, held_out_from
    )


def stream(
    spark: SparkSession,
    job: Literal[
        "dumps", "clean", "score", "load", "ratings", "daily", "monthly", "bursts"
    ],
    arrivals: str,
    output: str,
    apps_path: str | None = None,
    resources_dir: str | None = None,
    every: str | None = None,
) -> JobResult:
    """Run a streaming job once on the available Parquet files, or repeatedly at a trigger interval.

    The dumps, clean and score jobs require the app registry, and score also requires the language resources.
    For the load job, the output is the warehouse directory.
    """
    if (job in ("dumps", "clean", "score") and not apps_path) or (
        job == "score" and not resources_dir
    ):
        raise ValueError(
            f"The job {job} needs --apps"
            + (" and --resources" if job == "score" else "")
        )
    store = TableStore(spark, output)
    streaming_job = {
        "dumps": lambda: reviews.DumpIngest(store, read_apps(spark, apps_path)),
        "clean": lambda: reviews.CleanReviews(store, read_apps(spark, apps_path)),
        "score": lambda: reviews.ScoreReviews(
            store, read_apps(spark, apps_path), load_analyser(spark, resources_dir)
        ),
        "load": lambda: reviews.WarehouseLoad(Warehouse(spark, output)),
        "ratings": lambda: monitors.CurrentRatings(store),
        "daily": lambda: monitors.DailyRatings(store),
        "monthly": lambda: monitors.MonthlySentiment(store),
        "bursts": lambda: monitors.ComplaintBursts(store),
    }[job]()
    streaming_job.start(arrivals, every).awaitTermination()
    return JobResult(streaming_job.result())


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> JobResult:
    """Run a built-in query on a data directory, optionally writing the result to ``output/<name>``."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(f"There is no query {name}; 'starsift queries' lists them")
    result_df = queries[name](spark, data_dir)
    return JobResult(
        write_table(result_df, f"{output}/{name}") if output else result_df
    )


COMMANDS: dict[str, Callable[..., JobResult]] = {
    "import-resources": resources.import_resources,
    "ingest": ingest.ingest_reviews,
    "ingest-dumps": ingest.ingest_dumps,
    "backfill": ingest.backfill_reviews,
    "upsert-latest": history.upsert_latest_reviews,
    "edit-history": history.write_edit_history,
    "import-csv": analyse.import_csv_files,
    "analyse": analyse.analyse_reviews,
    "explore": analyse.explore_reviews,
    "load": load.refresh_warehouse,
    "update": update.update_warehouse,
    "seed-banks": load.seed_banks,
    "append": load.append_new_reviews,
    "merge-labels": load.merge_review_labels,
    "complete-analysis": load.complete_analysis,
    "verify": maintain.verify_warehouse,
    "check": check,
    "store-by-month": maintain.store_by_month,
    "publish": maintain.publish_tables,
    "export": export,
    "insights": insights.build_insights,
    "trend": insights.export_sentiment_trend,
    "dashboard": insights.build_dashboard_cube,
    "run": run_all,
    "train": train,
    "predict": learn.apply_classifier,
    "impute-ratings": learn.impute_ratings,
    "learn-lexicon": learn.write_learned_lexicon,
    "cluster": learn.cluster_general_reviews,
    "score-pretrained": learn.score_with_pretrained,
    "stream": stream,
    "query": query,
}

OPTION_HELP = {
    "analysed_path": "the nine-column analysed dataset, as CSV or Parquet",
    "analysed_paths": "locations of the analysed dataset; the first that exists is read",
    "apps_path": "the registry of apps, as CSV or Parquet",
    "arrivals": "the folder in which Parquet files arrive",
    "block_on_rating": "also fail on ratings outside 1 to 5",
    "clean_path": "the five-column clean dataset, as CSV files or a Parquet table of records",
    "clean_paths": "locations of the clean dataset; the first that exists is read",
    "csv_path": "a folder of headed CSV files",
    "data_dir": "the folder that holds the tables as <name>.parquet",
    "database": "the catalog database in which banks and reviews get their names",
    "dumps_path": "JSON dump files, or a Parquet table of their lines",
    "enough": "the fallback storefront is used if the primary gives fewer reviews than this",
    "every": "keep watching at this interval, such as '1 minute'",
    "fetched_before": "take only reviews fetched before this day",
    "fetched_from": "take only reviews fetched from this day on",
    "held_out_from": "reviews from this day on are not trained on",
    "landed_path": "the Parquet table of fetched reviews",
    "model_dir": "a folder with model.onnx and tokenizer.json",
    "model_path": "a model that train has saved",
    "month": "reload only this month, as yyyy-MM or 'undated'",
    "output": "the folder to write to",
    "per_storefront": "the most reviews to take from one storefront of an app",
    "resources_dir": "the folder of language resources; see import-resources",
    "themes_path": "your own theme dictionary, as CSV or Parquet",
    "warehouse": "the warehouse's folder",
}


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    short_name = name.removesuffix("_paths").removesuffix("_path").removesuffix("_dir")
    kwargs: dict[str, Any] = {"dest": name, "help": OPTION_HELP.get(name, "")}
    if default is inspect.Parameter.empty:
        kwargs["required"] = True
    elif default is not None and annotation is not bool:
        kwargs |= {
            "default": default,
            "help": kwargs["help"] + " (default: %(default)s)",
        }
    if annotation is bool:
        kwargs["action"] = "store_true"
    elif get_origin(annotation) is Literal:
        kwargs["choices"] = get_args(annotation)
    elif name.endswith("_paths"):
        kwargs["nargs"] = "+"
    else:
        kwargs["type"] = {
            int: int,
            date: date.fromisoformat,
            date | None: date.fromisoformat,
        }.get(annotation, str)
    parser.add_argument("--" + short_name.replace("_", "-"), **kwargs)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="starsift", description="Customer-feedback analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in COMMANDS.items():
        description = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in inspect.signature(function).parameters.values():
            if parameter.annotation is CollectionPolicy:
                for field in dataclasses.fields(CollectionPolicy):
                    _add_option(subparser, field.name, field.type, field.default)
            elif parameter.annotation is not SparkSession:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, options: dict[str, Any]
) -> Any:
    if parameter.annotation is SparkSession:
        return spark
    if parameter.annotation is Warehouse:
        return Warehouse(spark, options[parameter.name])
    if parameter.annotation is CollectionPolicy:
        return CollectionPolicy(
            *(options[field.name] for field in dataclasses.fields(CollectionPolicy))
        )
    return options[parameter.name]


def show(result: JobResult) -> None:
    """Print the first rows of each report and of the job's main result."""
    for title, df in {**result.reports, "result": result.rows}.items():
        print(title)
        df.show(MAX_DISPLAY_ROWS, truncate=MAX_COLUMN_WIDTH)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exit with a message and status 1 on a missing input, failed check or usage error."""
    options = vars(build_parser().parse_args(argv))
    if options["command"] == "queries":
        print(
            "\n".join(
                f"{name:28} {function.__doc__}"
                for name, function in discover_queries().items()
            )
        )
        return
    function = COMMANDS[options["command"]]
    spark = SparkSession.getActiveSession() or build_session()
    try:
        parameters = inspect.signature(function).parameters.values()
        show(
            function(
                *(
                    _resolve_argument(spark, parameter, options)
                    for parameter in parameters
                )
            )
        )
    except (FileNotFoundError, ValueError) as error:
        sys.exit(f"starsift: {error}")
