"""Run the jobs from a shell or a scheduler."""

from __future__ import annotations

import argparse
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from reelrank.functions.clock import TIME_FORMAT
from reelrank.models import losses
from reelrank.models.checkpoints import load_model
from reelrank.models.dataset import Dataset
from reelrank.models.fold_in import FoldIn
from reelrank.models.networks import ARCHITECTURES
from reelrank.models.recommender import (
    GraphRecommender,
    Recommender,
    create_recommender,
)
from reelrank.operators import metrics
from reelrank.operators.clicks import clean_clicks
from reelrank.operators.near_titles import near_title_matches
from reelrank.operators.time_formats import COMMON_FORMATS, TIME_FORMATS
from reelrank.plans import (
    evaluation,
    features,
    incremental,
    serving,
    training,
    training_data,
    workflow,
)
from reelrank.plans.graph_updates import GraphVectors
from reelrank.runtime import build_session
from reelrank.sources.csv_files import read_records
from reelrank.sources.feature_tables import FORMATS, read_feature_tables
from reelrank.sources.tables import WATCH_LOG_SCHEMA, read_stream
from reelrank.streaming import sinks
from reelrank.training.settings import DEFAULTS, Settings

Options = argparse.Namespace

# The training settings that have a flag of the same name.
_TRAINING_FLAGS = (
    "epochs",
    "resumed_epochs",
    "batch_size",
    "lanes",
    "lane_steps",
    "batches",
    "width",
    "seed",
)
_INCREMENTAL_TABLES = {
    "sessions": incremental.Sessions,
    "popularity": incremental.ItemPopularity,
    "activity": incremental.UserActivity,
}


def _load_dataset(spark: SparkSession, options: Options) -> Dataset:
    tables = read_feature_tables(spark, options.features, options.format)
    if options.interactions:
        tables = tables._replace(
            interactions=features.read_imported_interactions(
                spark, options.interactions
            )
        )
    return Dataset(
        *(
            features.with_train_only_users(tables)
            if options.train_only_users
            else tables
        )
    )


def _load_recommender(spark: SparkSession, folder: str, data: Dataset) -> Recommender:
    return create_recommender(load_model(spark, f"{folder}/model"), data)


def _load_graph_model(spark: SparkSession, options: Options) -> GraphRecommender:
    if not isinstance(
        model := _load_recommender(
            spark, options.trained, _load_dataset(spark, options)
        ),
        GraphRecommender,
    ):
        raise ValueError(
            f"This job needs a lightgcn model, but {options.trained} holds {model.model.name}."
        )
    return model


def _read_catalog(spark: SparkSession, options: Options) -> DataFrame | None:
    return spark.read.parquet(options.catalog) if options.catalog else None


def _build_settings(options: Options) -> Settings:
    chosen = {
        name: getattr(options, name)
        for name in _TRAINING_FLAGS
        if getattr(options, name) is not None
    }
    if options.batches:
        chosen["batch_size"] = None
    return replace(DEFAULTS[options.model], **chosen)


def _features(spark: SparkSession, options: Options) -> DataFrame:
    """Build the interaction, item and user tables from a click log."""
    times = COMMON_FORMATS if options.time_format == "auto" else options.time_format
    catalog = _read_catalog(spark, options)
    reading = {"time_format": times}
    if options.log_format == "csv":
        reading |= {
            "order_column": options.order_column,
            "loose_search": options.loose_search,
        }
        return features.build_from_csv(
            spark, options.log, catalog, options.output, options.format, **reading
        ).report
    is_loaded = options.log_format == "loaded"
    log = (
        features.read_loaded_clicks(spark, options.log).clicks
        if is_loaded
        else spark.read.parquet(options.log)
    )
    job = features.FeatureJob(
        log, catalog, loose_search=options.loose_search, **reading
    )
    return job.store(options.output, options.format)


def _load(spark: SparkSession, options: Options) -> DataFrame:
    """Store CSV click files with undeclared time formats as one typed log, and show what each file gave."""
    candidates = COMMON_FORMATS if options.loose_times else TIME_FORMATS
    return features.load_clicks(
        spark, options.files, options.output, options.order_column, candidates
    ).files


def _link(spark: SparkSession, options: Options) -> None:
    """Write the catalog entries whose titles are within two typing errors of each movie's to a new Parquet folder."""
    near_title_matches(
        _load_dataset(spark, options).items, _read_catalog(spark, options)
    ).write.parquet(options.output)


def _import(spark: SparkSession, options: Options) -> None:
    """Store indexed interactions from another tool's CSV files, numbered in file order."""
    features.import_interactions(spark, options.files, options.output)


def _ingest(spark: SparkSession, options: Options) -> DataFrame:
    """Add the CSV files not yet seen to a click table and list the rejected ones."""
    table = incremental.UploadedClicks(spark, options.output)
    table.merge(read_records(spark, options.uploads), uuid.uuid4().hex)
    return table.rejected_files()


def _export(spark: SparkSession, options: Options) -> None:
    """Store splits, feature vectors, loss weights and the train graph for other trainers."""
    training_data.export_training_data(_load_dataset(spark, options), options.output)


def _train(spark: SparkSession, options: Options) -> DataFrame:
    """Train, resume or load a model and show its validation and test metrics."""
    settings, start = _build_settings(options), None
    if options.start:
        settings = replace(
            settings,
            epochs=options.epochs or settings.resumed_epochs,
            rate=settings.resumed_rate,
        )
        start = load_model(spark, f"{options.start}/model")
    training.train_model(
        options.model,
        _load_dataset(spark, options),
        options.output,
        options.mode,
        settings,
        start,
    )
    return training.read_metrics(spark, options.output).orderBy("split", "k")


def _workflow(spark: SparkSession, options: Options) -> DataFrame:
    """Go from a Parquet log to feature tables, a trained model and its lists by id, and show the metrics."""
    inputs = spark.read.parquet(options.log), _read_catalog(spark, options)
    lists = workflow.log_to_recommendations(
        *inputs, options.model, options.output, _build_settings(options)
    )
    lists.write.parquet(options.lists)
    return training.read_metrics(spark, f"{options.output}/{options.model}").orderBy(
        "split", "k"
    )


def _loss(spark: SparkSession, options: Options) -> DataFrame:
    """Show a trained model's mean training loss over one epoch of examples."""
    model = _load_recommender(spark, options.trained, _load_dataset(spark, options))
    if model.model.architecture.network:
        return losses.sequence_loss(model)
    return losses.mean_bpr_loss(losses.epoch_bpr_losses(model))


def _compare(spark: SparkSession, options: Options) -> DataFrame:
    """Show the test metrics of trained models side by side."""
    data = _load_dataset(spark, options)
    return evaluation.results_table(
        {folder: _load_recommender(spark, folder, data) for folder in options.trained}
    )


def _baseline(spark: SparkSession, options: Options) -> DataFrame:
    """Show the metrics of recommending the most watched unseen movies."""
    data = _load_dataset(spark, options)
    return metrics.ranking_metrics(
        metrics.popularity_ranks(data.interactions, data.items)
    ).orderBy("split", "k")


def _recommend(spark: SparkSession, options: Options) -> None:
    """Write every user's best unseen movies to a new Parquet folder."""
    model = _load_recommender(spark, options.trained, _load_dataset(spark, options))
    model.recommend(options.k, options.sample, not options.keep_seen).write.parquet(
        options.output
    )


def _answer(spark: SparkSession, options: Options) -> None:
    """Write best and sampled movies for a Parquet table of requests, each with a user_id and a list item_ids."""
    model = _load_recommender(spark, options.trained, _load_dataset(spark, options))
    requests = serving.Requests(
        model,
        serving.histories_from_lists(spark.read.parquet(options.requests), model.data),
    )
    requests.answer(options.k, not options.keep_seen).write.parquet(options.output)


def _welcome(spark: SparkSession, options: Options) -> None:
    """Write lists for users that a trained graph model has never seen, from Parquet tables of clicks and profiles."""
    frozen = FoldIn(_load_graph_model(spark, options))
    clicks = spark.read.parquet(options.clicks)
    profiles = spark.read.parquet(options.profiles)
    frozen.serve(clicks, profiles, options.k).write.parquet(options.output)


def _place(spark: SparkSession, options: Options) -> None:
    """Write vectors and neighbours of movies new to a trained graph model, from Parquet clicks and profiles."""
    frozen = FoldIn(_load_graph_model(spark, options))
    clicks = spark.read.parquet(options.clicks)
    profiles = spark.read.parquet(options.profiles)
    frozen.place_movies(clicks, profiles, options.k).write.parquet(options.output)


def _graph(spark: SparkSession, options: Options) -> None:
    """Store a trained graph model's vectors on the feature tables, once, and merge further loads of clicks in."""
    model = _load_graph_model(spark, options)
    graph = GraphVectors(spark, options.output)
    graph.start_from(model)
    graph.merge(model.data.interactions, "feature tables")
    for path in options.loads:
        graph.merge(spark.read.parquet(path), uuid.uuid4().hex)


def _similar(spark: SparkSession, options: Options) -> None:
    """Write the nearest movies of every movie, or of chosen ones, to a new Parquet folder."""
    model = _load_recommender(spark, options.trained, _load_dataset(spark, options))
    if options.movies:
        serving.similar_to(
            model, spark.read.parquet(options.movies), options.k
        ).write.parquet(options.output)
    else:
        model.similar_items(options.k).write.parquet(options.output)


def _stream(spark: SparkSession, options: Options) -> None:
    """Keep a table current from a folder into which Parquet files of the log arrive."""
    log = read_stream(spark, options.log, WATCH_LOG_SCHEMA, options.files_per_batch)
    if options.table == "clicks":
        query = sinks.append_clicks_by_month(log, options.output, options.every)
    else:
        table = _INCREMENTAL_TABLES[options.table](spark, options.output)
        query = sinks.merge_stream_into_table(
            clean_clicks(log).select("user_id", "item_id", "datetime"),
            table,
            options.every,
        )
    query.awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelrank", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="job")

    def command(job: Callable, *folders: str) -> argparse.ArgumentParser:
        own = commands.add_parser(
            job.__name__.lstrip("_"), help=job.__doc__, description=job.__doc__
        )
        own.set_defaults(job=job)
        for folder in folders:
            own.add_argument(folder)
        if "features" in folders:
            own.add_argument(
                "--format",
                choices=FORMATS,
                default="parquet",
                help="format of the feature tables",
            )
            own.add_argument(
                "--interactions",
                help="output of the import job, to use instead of the stored ones",
            )
            own.add_argument(
                "--train-only-users",
                action="store_true",
                help="describe users by their train rows only",
            )
        return own

    build = command(_features, "log", "output")
    build.add_argument(
        "--time-format",
        default=TIME_FORMAT,
        help="Spark pattern of the log's times, or auto",
    )
    build.add_argument(
        "--log-format",
        choices=[*FORMATS, "loaded"],
        default="parquet",
        help="loaded: by the load job",
    )
    build.add_argument(
        "--format",
        choices=FORMATS,
        default="parquet",
        help="format of the feature tables",
    )
    load = command(_load, "files", "output")
    load.add_argument(
        "--loose-times",
        action="store_true",
        help="also try zones, AM and PM, Unix times and others",
    )
    for job in (build, load):
        job.add_argument(
            "--order-column",
            help="column of a CSV log that holds its order; else files count as written",
        )
    build.add_argument(
        "--loose-search",
        action="store_true",
        help="also enrich from titles that match only loosely",
    )
    command(_ingest, "uploads", "output")
    command(_import, "files", "output")
    command(_link, "features", "catalog", "output")
    command(_export, "features", "output")

    train = command(_train, "features", "output")
    train.add_argument("--mode", choices=training.MODES, default="train")
    train.add_argument(
        "--start",
        help="output folder of a training job whose weights to tune further, at a low rate",
    )
    whole = command(_workflow, "log", "output", "lists")
    for job in (build, whole):
        job.add_argument(
            "--catalog", help="Parquet movie catalog; without one nothing is enriched"
        )
    for job in (train, whole):
        job.add_argument("--model", choices=list(ARCHITECTURES), required=True)
        for name in _TRAINING_FLAGS:
            job.add_argument("--" + name.replace("_", "-"), type=int)

    command(_baseline, "features")
    command(_loss, "features", "trained")
    command(_compare, "features").add_argument(
        "trained", nargs="+", help="output folders of training jobs"
    )
    recommend = command(_recommend, "features", "trained", "output")
    recommend.add_argument(
        "--sample",
        action="store_true",
        help="draw by probability instead of taking the best",
    )
    answer = command(_answer, "features", "trained", "requests", "output")
    similar = command(_similar, "features", "trained", "output")
    similar.add_argument(
        "--movies", help="Parquet table with the item_id of each movie to ask about"
    )
    for job in (recommend, answer):
        job.add_argument(
            "--keep-seen",
            action="store_true",
            help="also offer movies from the history",
        )
    welcome, place = (
        command(job, "features", "trained", "clicks", "profiles", "output")
        for job in (_welcome, _place)
    )
    command(_graph, "features", "trained", "output").add_argument(
        "loads", nargs="*", help="Parquet interactions"
    )
    for job in (recommend, answer, similar, welcome, place):
        job.add_argument("-k", type=int, default=10)

    stream = command(_stream, "log", "output")
    stream.add_argument(
        "--table", choices=["clicks", *_INCREMENTAL_TABLES], required=True
    )
    stream.add_argument(
        "--every", help='interval such as "1 minute"; without it, catch up and stop'
    )
    stream.add_argument("--files-per-batch", type=int)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reelrank").setLevel(logging.INFO)
    report = options.job(SparkSession.getActiveSession() or build_session(), options)
    if report is not None:
        report.show(100, truncate=False)
