"""Command-line interface for the jobs. Tables are Parquet paths; timestamps are ISO-8601 and default to UTC."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from recfunnel.operators.embeddings import filter_valid_embeddings
from recfunnel.operators.feature_views import VIEWS, FeatureView
from recfunnel.operators.messages import decode_events, encode_events
from recfunnel.operators.ranker_training import OBJECTIVES, RankerTraining
from recfunnel.operators.recommender import Recommender
from recfunnel.operators.tower_training import TowerTraining
from recfunnel.plans import features, indexing, recommend, training
from recfunnel.plans.daily_refresh import DailyRefresh
from recfunnel.schemas import CATALOG_UPDATES_SCHEMA, REQUESTS_SCHEMA
from recfunnel.sources.endpoints import (
    Database,
    Folder,
    MessageFolder,
    MessageSource,
    MessageTarget,
    TableEndpoint,
    Topic,
    TopicDump,
)
from recfunnel.sources.tables import read_tower_weights, stream_files
from recfunnel.streaming.features import start_feature_job, start_online_updates
from recfunnel.streaming.indexing import start_catalog_pushes, start_index_updates
from recfunnel.streaming.landing import start_landing_streams
from recfunnel.streaming.requests import start_answering, start_json_serving
from recfunnel.streaming.runs import Run, wait_for

MESSAGES_HELP = "kafka://SERVERS/TOPIC, parquet:PATH for a topic kept as Parquet, or a folder of JSON lines"
TABLE_HELP = "a Parquet folder, or db:TABLE or db:QUERY in the --database"

OPTIONS = {
    "messages": {"help": MESSAGES_HELP},
    "user-features": {"help": TABLE_HELP},
    "item-features": {"help": TABLE_HELP},
    "history": {"help": TABLE_HELP},
    "database": {
        "help": "a JSON file with the JDBC url and further options, such as the login"
    },
    "kafka": {"help": "a JSON file with further options for the Kafka connector"},
    "view": {"choices": [view.name for view in VIEWS]},
    "events": {"help": "decoded events"},
    "arrivals": {
        "help": "decoded events that came in since; only their dates are counted again"
    },
    "new-messages": {"help": "raw messages with their partitions and offsets"},
    "profiles": {"help": "user profiles"},
    "catalog": {"help": "pushed catalog items"},
    "item-vectors": {"help": "ready-made item vectors"},
    "user-vectors": {
        "help": "stored user embeddings, to reuse or to measure the search effort over"
    },
    "requests": {"help": "calls for recommendations"},
    "examples": {"help": "graded candidates, grouped by query"},
    "towers": {"help": "the saved two-tower model"},
    "ranker": {"help": "the saved ranker; without one, lists stay in retrieval order"},
    "index": {"help": "the item index"},
    "output": {"help": "where the job writes"},
    "checkpoints": {
        "help": "where the stream keeps its progress; give the same again to resume"
    },
    "until-caught-up": {
        "action": "store_true",
        "help": "stop when the present input has been processed",
    },
    "start": {"type": datetime.fromisoformat},
    "end": {"type": datetime.fromisoformat},
    "first": {"type": date.fromisoformat, "help": "the date of the first daily run"},
    "last": {"type": date.fromisoformat, "help": "the date of the last daily run"},
    "now": {
        "type": datetime.fromisoformat,
        "help": "the time as of which the job runs",
    },
    "cutoff": {
        "type": datetime.fromisoformat,
        "help": "what starts from this time on is held out",
    },
    "run-no": {
        "type": int,
        "default": 1,
        "help": "recorded with the items that this run adds",
    },
    "recall": {
        "type": float,
        "help": "the mean share of their true neighbors that users should find",
    },
    "effort": {
        "type": float,
        "help": "how far a search looks; by default as stored with the index",
    },
    "batch-bytes": {
        "type": int,
        "help": "how much of a folder's backlog one micro-batch takes",
    },
    "online": {"help": "the online feature tables"},
    "refresh": {
        "help": "the output of daily refreshes, of which the latest finished one serves"
    },
    "vector-store": {
        "help": "where encoded users' embeddings are kept for later requests"
    },
    "retry-minutes": {
        "type": float,
        "default": 5,
        "help": "how long to wait before a failed stage is tried again",
    },
    "epochs": {"type": int, "default": TowerTraining.epochs},
    "objective": {"choices": OBJECTIVES, "default": RankerTraining.objective},
}

Job = Callable[[SparkSession, argparse.Namespace], None]
JOB_ARGUMENTS: dict[Job, tuple[list[str], list[str]]] = {}


def job(required: str, optional: str = "") -> Callable[[Job], Job]:
    """Register a function as a subcommand. Both arguments are space-separated keys of ``OPTIONS``."""

    def register(func: Job) -> Job:
        JOB_ARGUMENTS[func] = required.split(), optional.split()
        return func

    return register


@job("events messages", "kafka")
def publish_events(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish an event table as JSON messages."""
    sink = _build_message_source(args)
    if not isinstance(sink, MessageTarget):
        raise SystemExit(
            "Messages are published to a topic or to a folder of JSON lines"
        )
    sink.publish(encode_events(spark.read.parquet(args.events)))


@job(
    "messages user-features item-features checkpoints",
    "kafka database batch-bytes until-caught-up",
)
def stream_features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Aggregate raw messages into five-minute windows per user and per item."""
    wait_for(
        *start_feature_job(
            spark,
            _build_message_source(args),
            _build_feature_endpoints(args),
            _build_run_config(args),
        )
    )


@job("messages output checkpoints", "kafka batch-bytes until-caught-up")
def stream_online(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the online feature tables from a stream of raw messages."""
    events = decode_events(_build_message_source(args).stream(spark))
    wait_for(
        *[
            start_online_updates(events, view, args.output, _build_run_config(args))
            for view in VIEWS
        ]
    )


@job("messages output checkpoints", "kafka batch-bytes until-caught-up")
def land_events(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest raw messages into a date-partitioned event table, quarantining those without a timestamp."""
    wait_for(
        *start_landing_streams(
            _build_message_source(args).stream(spark),
            args.output,
            _build_run_config(args),
        )
    )


@job("events output", "arrivals")
def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill both feature tables from archived events, or recompute the dates affected by newly arrived events."""
    features.backfill(
        spark.read.parquet(args.events),
        args.output,
        *_read_optional_tables(spark, args.arrivals),
    )


@job("view history new-messages output", "database")
def merge_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Aggregate new messages and merge them into a stored copy of a feature view's history."""
    history = features.FeatureHistory(spark, args.output, _get_feature_view(args))
    history.start_from(_table(args.history, args).read(spark))
    history.merge(spark.read.parquet(args.new_messages))


@job("user-features item-features start end output", "database")
def materialize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert each entity's latest window within a time range into the online tables."""
    features.materialize(
        spark, _build_feature_endpoints(args), args.output, args.start, args.end
    )


@job("view history first last output", "database")
def catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a snapshot of the online table for each daily run in a date range."""
    features.catch_up(
        _get_feature_view(args),
        _table(args.history, args).read(spark),
        args.output,
        args.first,
        args.last,
    )


@job("item-vectors index", "run-no user-vectors")
def load_index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add precomputed item vectors to the index."""
    indexing.add_vectors(
        spark.read.parquet(args.item_vectors),
        args.index,
        args.run_no,
        _read_user_vectors(spark, args),
    )


@job("catalog towers index", "run-no user-vectors")
def ingest_items(spark: SparkSession, args: argparse.Namespace) -> None:
    """Embed the items from catalog updates and merge them into the index."""
    updates = spark.read.parquet(args.catalog)
    weights = read_tower_weights(spark, args.towers)
    indexing.ingest_items(
        updates, weights, args.index, args.run_no, _read_user_vectors(spark, args)
    )


@job("catalog towers index checkpoints", "user-vectors until-caught-up")
def stream_index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the index from a stream of catalog changes."""
    updates = stream_files(spark, args.catalog, CATALOG_UPDATES_SCHEMA)
    weights = read_tower_weights(spark, args.towers)
    wait_for(
        start_index_updates(
            updates,
            weights,
            args.index,
            _build_run_config(args),
            _read_user_vectors(spark, args),
        )
    )


@job(
    "messages towers index checkpoints",
    "user-vectors kafka batch-bytes until-caught-up",
)
def stream_pushes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the index from a stream of JSON catalog messages with string item ids."""
    messages = _build_message_source(args).stream(spark)
    weights = read_tower_weights(spark, args.towers)
    wait_for(
        start_catalog_pushes(
            messages,
            weights,
            args.index,
            _build_run_config(args),
            _read_user_vectors(spark, args),
        )
    )


@job("index", "user-vectors")
def build_cells(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recluster the index after it has grown or changed significantly."""
    indexing.ItemIndex(spark, args.index).build_cells(_read_user_vectors(spark, args))


@job("index user-vectors recall")
def tune_index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Find the search effort needed for a target recall across all users, store it with the index and print it."""
    print(
        indexing.ItemIndex(spark, args.index).tune(
            _read_user_vectors(spark, args), args.recall
        )
    )


@job("index")
def index_size(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the number of items in the index."""
    print(indexing.ItemIndex(spark, args.index).read().count())


@job("requests profiles events now towers index output", "ranker user-vectors effort")
def answer_requests(spark: SparkSession, args: argparse.Namespace) -> None:
    """Generate ranked recommendations for a table of requests."""
    recommend.answer_requests(
        spark.read.parquet(args.requests), _load_recommender(spark, args), args.output
    )


@job("requests profiles events now refresh output")
def answer_from_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Generate recommendations for a table of requests using the towers, index and ranker of one daily refresh."""
    deployment = recommend.Deployment.from_refresh(spark, args.refresh)
    recommender = deployment.load(
        *_read_optional_tables(spark, args.profiles, args.events), args.now
    )
    recommend.answer_requests(
        spark.read.parquet(args.requests), recommender, args.output
    )


@job("requests profiles online now towers index output", "ranker effort")
def answer_online(spark: SparkSession, args: argparse.Namespace) -> None:
    """Generate recommendations for a table of requests using online table counters instead of the event archive."""
    recommender = _build_deployment(args).load_online(
        spark.read.parquet(args.profiles), args.online, args.now
    )
    recommend.answer_requests(
        spark.read.parquet(args.requests), recommender, args.output
    )


@job(
    "messages profiles events now towers index output checkpoints",
    "ranker vector-store effort kafka until-caught-up",
)
def serve_json(spark: SparkSession, args: argparse.Namespace) -> None:
    """Serve JSON responses for a stream of JSON requests with string ids."""
    recommender = _build_deployment(args).load(
        *_read_optional_tables(spark, args.profiles, args.events),
        args.now,
        args.vector_store,
    )
    wait_for(
        *start_json_serving(
            _build_message_source(args).stream(spark),
            recommender,
            args.output,
            _build_run_config(args),
        )
    )


@job(
    "requests profiles events now towers index output checkpoints",
    "ranker user-vectors effort until-caught-up",
)
def stream_answers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Generate ranked recommendations for a stream of requests."""
    requests = stream_files(spark, args.requests, REQUESTS_SCHEMA)
    wait_for(
        *start_answering(
            requests,
            _load_recommender(spark, args),
            args.output,
            _build_run_config(args),
        )
    )


@job("events profiles catalog cutoff output", "epochs")
def train_towers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train the two-tower model from scratch, embed all users and items, and build a new index."""
    tables = _read_optional_tables(spark, args.events, args.profiles, args.catalog)
    training.retrain_candidate_generator(
        *tables, args.output, args.cutoff, TowerTraining(args.epochs)
    )


@job("events profiles catalog towers cutoff output", "epochs")
def continue_towers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Continue training a saved two-tower model and print the losses per epoch."""
    tables = _read_optional_tables(
        spark, args.events, args.profiles, args.catalog, args.towers
    )
    training.continue_training(
        *tables, args.output, args.cutoff, TowerTraining(args.epochs)
    ).show(args.epochs + 1)


@job("examples cutoff output", "objective")
def train_ranker(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train and save the ranker, and report its held-out NDCG."""
    training.retrain_ranker(
        spark.read.parquet(args.examples),
        args.output,
        args.cutoff,
        RankerTraining(args.objective),
    )


@job(
    "user-features item-features events profiles catalog now output",
    "database retry-minutes",
)
def daily_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Materialize features and retrain both stages. An interrupted run resumes where it left off."""
    tables = _read_optional_tables(spark, args.events, args.profiles, args.catalog)
    delay = timedelta(minutes=args.retry_minutes)
    DailyRefresh(
        _build_feature_endpoints(args),
        *tables,
        args.now,
        args.output,
        retry_delay=delay,
    ).run()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected job in a Spark session configured by the environment."""
    parser = argparse.ArgumentParser("recfunnel", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for func, (required, optional) in JOB_ARGUMENTS.items():
        subparser = subparsers.add_parser(
            func.__name__.replace("_", "-"), help=func.__doc__
        )
        subparser.set_defaults(job=func, batch_bytes=None)
        for name in required + optional:
            subparser.add_argument(
                f"--{name}", required=name in required, **OPTIONS[name]
            )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("recfunnel").setLevel(logging.INFO)
    args.job(SparkSession.builder.getOrCreate(), args)


def _read_optional_tables(
    spark: SparkSession, *paths: str | None
) -> list[DataFrame | None]:
    return [spark.read.parquet(path) if path else None for path in paths]


def _build_message_source(args: argparse.Namespace) -> MessageSource:
    if args.messages.startswith("kafka://"):
        servers, _, topic = args.messages.removeprefix("kafka://").partition("/")
        return Topic(
            servers,
            topic or Topic.name,
            json.loads(Path(args.kafka).read_text()) if args.kafka else {},
        )
    if args.messages.startswith("parquet:"):
        return TopicDump(args.messages.removeprefix("parquet:"), args.batch_bytes)
    return MessageFolder(args.messages, args.batch_bytes)


def _table(location: str, args: argparse.Namespace) -> TableEndpoint:
    if not location.startswith("db:"):
        return Folder(location)
    if not args.database:
        raise SystemExit(f"{location} needs --database")
    options = json.loads(Path(args.database).read_text())
    table_or_query = location.removeprefix("db:")
    url = options.pop("url")
    return (
        Database.from_query(url, table_or_query, options)
        if len(table_or_query.split()) > 1
        else Database(url, table_or_query, options)
    )


def _build_feature_endpoints(
    args: argparse.Namespace,
) -> dict[FeatureView, TableEndpoint]:
    return {view: _table(getattr(args, view.source), args) for view in VIEWS}


def _get_feature_view(args: argparse.Namespace) -> FeatureView:
    return next(view for view in VIEWS if view.name == args.view)


def _build_run_config(args: argparse.Namespace) -> Run:
    return Run(args.checkpoints, args.until_caught_up)


def _read_user_vectors(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame | None:
    return (
        filter_valid_embeddings(spark.read.parquet(args.user_vectors))
        if args.user_vectors
        else None
    )


def _build_deployment(args: argparse.Namespace) -> recommend.Deployment:
    return recommend.Deployment(args.towers, args.index, args.ranker, args.effort)


def _load_recommender(spark: SparkSession, args: argparse.Namespace) -> Recommender:
    profiles, events, user_vectors = _read_optional_tables(
        spark, args.profiles, args.events, args.user_vectors
    )
    return _build_deployment(args).load(profiles, events, args.now, user_vectors)
