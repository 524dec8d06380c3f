"""Clean and analyse a registry of travel places and generate recommendations."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.functions.draws import DEFAULT_SEED
from waypost.operators.clustering import N_CLUSTERS
from waypost.operators.factor_search import DEFAULT_TOP_K
from waypost.operators.factorisation import DEFAULT_MODEL_SETTINGS, ModelSettings
from waypost.operators.sampling import Sampling
from waypost.operators.serving import number_users
from waypost.plans import ingest, merge, quality
from waypost.plans.history import write_place_history
from waypost.plans.outputs import Outputs
from waypost.plans.prepare import prepare_data
from waypost.plans.recommend import publish_candidates, recommend_places
from waypost.plans.refresh import full_refresh, reconcile
from waypost.plans.release import publish_release
from waypost.plans.report import write_analytics_report
from waypost.queries import all_queries
from waypost.schemas import (
    CANDIDATE_SCORES_SCHEMA,
    DATED_RATINGS_SCHEMA,
    DISTRICTS_SCHEMA,
    PLACE_UPDATES_SCHEMA,
    PLACES_SCHEMA,
    RATINGS_SCHEMA,
    TRAVELLERS_SCHEMA,
)
from waypost.session import get_session
from waypost.sources.feeds import read_csv_stream, read_parquet_stream
from waypost.sources.lists import UnknownUser
from waypost.sources.store import MissingTable
from waypost.sources.tables import InputError, read_validated
from waypost.streaming.listings import DistinctListings, OpenListingCounts
from waypost.streaming.ratings import (
    DailyDistrictRatings,
    DistinctRatings,
    PlaceRatingStats,
    TrendingPlaces,
)

EXIT_CODES = {InputError: 2, MissingTable: 3, UnknownUser: 4}

# Maps each stream name to its job class and Parquet input schema; None means the job reads CSV exports.
STREAMS = {
    "distinct-listings": (DistinctListings, None),
    "open-listing-counts": (OpenListingCounts, PLACE_UPDATES_SCHEMA),
    "distinct-ratings": (DistinctRatings, RATINGS_SCHEMA),
    "daily-district-ratings": (DailyDistrictRatings, RATINGS_SCHEMA),
    "place-rating-stats": (PlaceRatingStats, RATINGS_SCHEMA),
    "trending-places": (TrendingPlaces, RATINGS_SCHEMA),
}

OPTION_HELP = {
    "approximate": "search a shortlist rather than the whole catalogue",
    "candidates": "table of user_id, place_id and score",
    "catalogue": "table of places: Parquet, CSV, or the places folder of an output",
    "clusters": "number of district clusters",
    "data": "folder that holds the standard input tables",
    "delivery": "table of newly received ratings",
    "districts": "the official table of districts and provinces",
    "every": "keep running, with this pause between batches",
    "factors": "length of each user's and place's vector",
    "files_per_batch": "most files to take into one batch",
    "iterations": "passes of alternating least squares",
    "job": f"one of {', '.join(STREAMS)}",
    "label": "name of the delivery, by which a repeat is recognised",
    "list_length": "places per user",
    "name": "a name from list-queries",
    "output": "folder that holds the written tables",
    "ratings": "table of ratings",
    "regularisation": "penalty on long vectors",
    "run_id": "name of the run; giving it again does only what is left",
    "save_to": "new folder for the whole result, as Parquet",
    "seed": "seed of all random choices",
    "source": "folder, or file, in which the input lands",
    "start_from": "catalogue to copy if the output has none yet",
    "travellers": "table of user profiles",
    "unseen_only": "leave out the places that a user has rated",
    "updates": "the registry's change feed",
    "user_id": "the user to look up",
}


def refresh(spark: SparkSession, source: str, output: str, run_id: str = "") -> None:
    """Run prepare, analyse and recommend in order, resuming an interrupted run."""
    outputs = Outputs(spark, output)
    full_refresh(source, outputs, run_id)
    _print_rows(reconcile(outputs))


def prepare(
    spark: SparkSession, source: str, output: str, seed: int = DEFAULT_SEED
) -> None:
    """Build a catalogue from the registry's CSV exports and generate synthetic users and ratings."""
    _print_record(prepare_data(source, Outputs(spark, output), Sampling(seed=seed)))


def analyse(
    spark: SparkSession, catalogue: str, output: str, clusters: int = N_CLUSTERS
) -> None:
    """Publish the analytics report for a catalogue."""
    _print_record(write_analytics_report(catalogue, Outputs(spark, output), clusters))


def recommend(
    spark: SparkSession,
    ratings: str,
    catalogue: str,
    output: str,
    unseen_only: bool = False,
    approximate: bool = False,
    list_length: int = DEFAULT_TOP_K,
    factors: int = DEFAULT_MODEL_SETTINGS.n_factors,
    iterations: int = DEFAULT_MODEL_SETTINGS.iterations,
    regularisation: float = DEFAULT_MODEL_SETTINGS.regularisation,
    seed: int = DEFAULT_SEED,
) -> None:
    """Train the rating model and publish recommendations for every user."""
    outputs = Outputs(spark, output)
    settings = ModelSettings(factors, iterations, regularisation, seed)
    n_users = recommend_places(
        ratings, catalogue, outputs, settings, list_length, unseen_only, approximate
    )
    print(json.dumps({"users_served": n_users}))


def publish(spark: SparkSession, candidates: str, catalogue: str, output: str) -> None:
    """Publish recommendations from an external ranker's scores."""
    scores = read_validated(spark, candidates, CANDIDATE_SCORES_SCHEMA)
    n_users = publish_candidates(
        scores, read_validated(spark, catalogue, PLACES_SCHEMA), Outputs(spark, output)
    )
    print(json.dumps({"users_served": n_users}))


def release(
    spark: SparkSession,
    candidates: str,
    catalogue: str,
    output: str,
    clusters: int = N_CLUSTERS,
) -> None:
    """Publish analytics and recommendations together to the dashboard's fixed paths, and print the paths."""
    outputs = Outputs(spark, output)
    scores = read_validated(spark, candidates, CANDIDATE_SCORES_SCHEMA)
    publish_release(
        read_validated(spark, catalogue, PLACES_SCHEMA), scores, outputs, clusters
    )
    print(
        json.dumps(
            {
                "analytics": outputs.dashboard.document_path,
                "recommendations": outputs.dashboard.lists_path,
            }
        )
    )


def ingest_places(spark: SparkSession, source: str, output: str) -> None:
    """Ingest the registry's CSV exports into a table, quarantining malformed records."""
    _print_record(ingest.ingest_place_files(source, Outputs(spark, output)))


def ingest_ratings(spark: SparkSession, source: str, output: str) -> None:
    """Ingest rating CSV exports into a table, quarantining invalid lines."""
    _print_record(ingest.ingest_rating_files(source, Outputs(spark, output)))


def export_csv(
    spark: SparkSession,
    output: str,
    catalogue: str = "",
    travellers: str = "",
    ratings: str = "",
) -> None:
    """Export a catalogue, user profiles or ratings as CSV, and print the output directories."""
    if not (catalogue or travellers or ratings):
        raise InputError("export-csv needs --catalogue, --travellers or --ratings")
    outputs = Outputs(spark, output)
    exports = {
        outputs.places_csv: catalogue,
        outputs.users_csv: travellers,
        outputs.ratings_csv: ratings,
    }
    for export, source in exports.items():
        if source:
            export.replace(read_validated(spark, source, export.schema))
            print(export.location())


def validate_places(
    spark: SparkSession, catalogue: str, districts: str, output: str
) -> None:
    """Write a data quality report of places that would distort the analytics."""
    places = read_validated(spark, catalogue, PLACES_SCHEMA)
    quality.validate_places(
        places,
        read_validated(spark, districts, DISTRICTS_SCHEMA),
        Outputs(spark, output),
    )


def validate_ratings(
    spark: SparkSession, ratings: str, travellers: str, catalogue: str, output: str
) -> None:
    """Separate valid ratings from those with invalid values or unknown ids."""
    users = read_validated(spark, travellers, TRAVELLERS_SCHEMA)
    places = read_validated(spark, catalogue, PLACES_SCHEMA)
    raw_ratings = read_validated(spark, ratings, RATINGS_SCHEMA)
    _print_record(
        quality.validate_ratings(raw_ratings, users, places, Outputs(spark, output))
    )


def merge_places(
    spark: SparkSession, updates: str, output: str, start_from: str = ""
) -> None:
    """Merge a change feed into the output catalogue (copied from --start-from if missing) and refresh its summary."""
    outputs = Outputs(spark, output)
    if start_from and not outputs.places.exists():
        outputs.places.replace(read_validated(spark, start_from, PLACES_SCHEMA))
    if outputs.places.exists() and not outputs.district_counts.exists():
        merge.refresh_district_summary(outputs)
    merge.merge_place_updates(
        read_validated(spark, updates, PLACE_UPDATES_SCHEMA), outputs
    )
    _print_rows(merge.refresh_district_summary(outputs).filter("total_change != 0"))


def place_history(
    spark: SparkSession, catalogue: str, updates: str, ratings: str, output: str
) -> None:
    """Write each listing's version history with the ratings for each version, and print the output directory."""
    outputs = Outputs(spark, output)
    places = read_validated(spark, catalogue, PLACES_SCHEMA)
    change_feed = read_validated(spark, updates, PLACE_UPDATES_SCHEMA)
    write_place_history(
        places,
        change_feed,
        read_validated(spark, ratings, DATED_RATINGS_SCHEMA),
        outputs,
    )
    print(outputs.place_history.location())


def merge_ratings(spark: SparkSession, delivery: str, label: str, output: str) -> None:
    """Load a batch into the rating history and upsert it into the current ratings. Idempotent per label."""
    outputs = Outputs(spark, output)
    ratings = read_validated(spark, delivery, RATINGS_SCHEMA)
    merge.load_rating_history(ratings, label, outputs)
    merge.merge_current_ratings(ratings, label, outputs)


def stream(
    spark: SparkSession,
    job: str,
    source: str,
    output: str,
    catalogue: str = "",
    every: str = "",
    files_per_batch: int = 0,
) -> None:
    """Process new files in a landing directory once, or continuously with e.g. --every '1 minute'."""
    if job not in STREAMS:
        raise InputError(f"no stream is called {job}; choose from {', '.join(STREAMS)}")
    job_type, schema = STREAMS[job]
    if job_type is DailyDistrictRatings and not catalogue:
        raise InputError(f"{job} needs --catalogue")
    static_inputs = (
        [read_validated(spark, catalogue, PLACES_SCHEMA)]
        if job_type is DailyDistrictRatings
        else []
    )
    streaming_job = job_type(spark, output, *static_inputs)
    if schema is None:
        input_stream = read_csv_stream(spark, source, files_per_batch)
    else:
        input_stream = read_parquet_stream(spark, source, schema, files_per_batch)
    if every:
        streaming_job.start(input_stream, processingTime=every)
        spark.streams.awaitAnyTermination()
    else:
        streaming_job.catch_up(input_stream)


def show_analytics(spark: SparkSession, output: str) -> None:
    """Print the published analytics report."""
    _print_rows(Outputs(spark, output).analytics.read())


def show_users(spark: SparkSession, output: str) -> None:
    """Print the users who have recommendations, in numeric order."""
    _print_rows(number_users(Outputs(spark, output).recommendations.read()))


def lookup(spark: SparkSession, output: str, user_id: int) -> None:
    """Print one user's recommendations."""
    print(
        json.dumps(
            [
                entry.asDict()
                for entry in Outputs(spark, output).recommendations.lookup(user_id)
            ]
        )
    )


def list_queries() -> None:
    """Print the name and description of every named query."""
    for name, query_fn in all_queries().items():
        print(f"{name:30} {query_fn.__doc__}")


def query(spark: SparkSession, name: str, data: str, save_to: str = "") -> None:
    """Run a named query on a directory of input tables; show the first rows or save the full result as Parquet."""
    queries = all_queries()
    if name not in queries:
        raise InputError(f"no query is called {name}; choose from {', '.join(queries)}")
    result = queries[name](spark, data)
    if save_to:
        result.write.parquet(save_to)
    else:
        result.show(truncate=False)


COMMANDS = (
    refresh,
    prepare,
    analyse,
    recommend,
    publish,
    release,
    ingest_places,
    ingest_ratings,
    export_csv,
    validate_places,
    validate_ratings,
    merge_places,
    place_history,
    merge_ratings,
    stream,
    show_analytics,
    show_users,
    lookup,
    list_queries,
    query,
)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function in ``COMMANDS`` and one option per parameter."""
    parser = argparse.ArgumentParser(prog="waypost", description=__doc__)
    parser.add_argument(
        "--local-cores",
        type=int,
        help="run on this machine rather than where spark-submit says",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for parameter in inspect.signature(command, eval_str=True).parameters.values():
            if parameter.annotation is not SparkSession:
                _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    local_cores = arguments.pop("local_cores")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("waypost").setLevel(logging.INFO)
    if "spark" in inspect.signature(command).parameters:
        arguments["spark"] = SparkSession.getActiveSession() or get_session(
            f"waypost {command.__name__}", local_cores
        )
    try:
        command(**arguments)
    except tuple(EXIT_CODES) as error:
        print(f"waypost: {error}", file=sys.stderr)
        return EXIT_CODES[type(error)]
    return 0


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{_to_kebab_case(parameter.name)}"
    help_text = OPTION_HELP[parameter.name]
    if parameter.annotation is bool:
        parser.add_argument(flag, action="store_true", help=help_text)
    elif parameter.default is parameter.empty:
        parser.add_argument(
            flag, type=parameter.annotation, required=True, help=help_text
        )
    else:
        help_with_default = (
            f"{help_text} (default: {parameter.default})"
            if parameter.default
            else help_text
        )
        parser.add_argument(
            flag,
            type=parameter.annotation,
            default=parameter.default,
            help=help_with_default,
        )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def _print_record(metrics: Any) -> None:
    """Print a dataclass of job metrics as one JSON line."""
    print(json.dumps(asdict(metrics)))


def _print_rows(df: DataFrame) -> None:
    """Print a DataFrame as JSON lines, fetching one partition at a time."""
    for (line,) in df.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    ).toLocalIterator():
        print(line)
