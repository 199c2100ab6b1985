"""Command-line interface with one subcommand per job. Run ``python -m courtform --help``."""

import argparse
import importlib
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from courtform.defaults import CUTOFF, MAX_FIELDS, SEED, SPANS
from courtform.jobs import exchange, training
from courtform.jobs.backlog import find_missing_box_scores
from courtform.jobs.compaction import TARGET_BYTES, compact_store
from courtform.jobs.corrections import drop_repeats, merge_corrections
from courtform.jobs.end_to_end import run_all, train_from_csv
from courtform.jobs.features import FeatureTable
from courtform.jobs.forecasts import PredictionLedger, score_upcoming
from courtform.jobs.ingest import ingest
from courtform.jobs.matrix import write_matrix, write_training_set
from courtform.jobs.publishing import diff_versions, publish_features
from courtform.jobs.repair import repair_store
from courtform.operators.features import RATIO_MODES, FeatureSpec
from courtform.operators.team_encoding import fit_team_encoding
from courtform.plans.spread_models import spread_model_export
from courtform.schema import FAMILIES
from courtform.session import build_session, snapshot
from courtform.sources.colocated import ColocatedBoxes
from courtform.sources.extracts import ExtractFeed
from courtform.sources.publication import Publication
from courtform.sources.response_ledger import ResponseLedger
from courtform.sources.store import STORED_TABLES, Store
from courtform.streaming.box_assembly import start_box_assembly
from courtform.streaming.box_load import start_box_load
from courtform.streaming.fetch_health import start_fetch_health
from courtform.streaming.games import start_game_pairing
from courtform.streaming.runner import read_stream
from courtform.streaming.scoring import start_scoring
from courtform.streaming.team_form import start_team_form

STREAMS = ("games", "box-load", "box-assembly", "team-form", "fetch-health", "scoring")
MAX_DISPLAY_ROWS = 50
TODAY = datetime.now(UTC).date()

OPTIONS = {
    "source": dict(help="the folder to read"),
    "target": dict(help="the folder to write"),
    "games": dict(help="a CSV file of games"),
    "features": dict(help="a CSV file of team features"),
    "job": dict(choices=STREAMS),
    "name": dict(
        help="a function in courtform.plans, such as results.season_standings"
    ),
    "--out": dict(
        help="a new folder for the result as Parquet; default: show its first rows"
    ),
    "--run-day": dict(type=date.fromisoformat, default=TODAY, help="default: today"),
    "--cutoff": dict(
        type=date.fromisoformat, default=CUTOFF, help="the first held-out day"
    ),
    "--seasons": dict(nargs="+", metavar="YYYY-YY", help="default: all"),
    "--families": dict(nargs="+", choices=FAMILIES, default=FAMILIES),
    "--all-fields": dict(
        action="store_true", help="give undeclared fields columns of their own"
    ),
    "--max-fields": dict(
        type=int, default=MAX_FIELDS, help="the most such columns in one table"
    ),
    "--extracts": dict(
        action="store_true", help="the feed is raw JSON files, not Parquet"
    ),
    "--one-per-key": dict(
        action="store_true", help="also drop all but a box score's first copy"
    ),
    "--target-bytes": dict(
        type=int, default=TARGET_BYTES, help="the file size to aim at"
    ),
    "--buckets": dict(type=int, help="default: as before, or by the largest season"),
    "--keep": dict(
        type=int, default=3, help="how many of the latest versions stay in use"
    ),
    "--restore": dict(
        type=int, metavar="VERSION", help="first make this version current again"
    ),
    "--since": dict(
        type=int, metavar="VERSION", help="default: the one before the current"
    ),
    "--thorough": dict(
        action="store_true", help="also compare every value with a rebuild"
    ),
    "--single-file": dict(
        action="store_true", help="write one file per table, without seasons"
    ),
    "--spans": dict(nargs="+", type=int, default=SPANS),
    "--shift": dict(
        type=int, default=1, help="how many games back a row's averages end"
    ),
    "--ratios": dict(choices=RATIO_MODES, default="raw"),
    "--team-columns": dict(
        action="store_true", help="also write a boolean per team and side"
    ),
    "--team-identity": dict(
        action="store_true", help="let the models know which teams play"
    ),
    "--models": dict(type=int, default=5),
    "--seed": dict(type=int, default=SEED),
    "--every": dict(
        help="keep running at this interval, such as '1 minute'; default: catch up"
    ),
}


def _ingest(source: Store, target: Store, **options) -> None:
    """Load a landed feed into a store."""
    ingest(source, target, **options).orderBy("season", "family").show(MAX_DISPLAY_ROWS)


def _show_loads(source: Store) -> None:
    """Show a store's response counts by load and outcome."""
    outcomes = ResponseLedger.of(source).outcomes().groupBy("run_no", "outcome").count()
    outcomes.orderBy(["run_no", "outcome"], ascending=[False, True]).show(
        MAX_DISPLAY_ROWS
    )


def _list_backlog(source: Store, seasons: list[str] | None, out: str | None) -> None:
    """List the box scores missing from a store, with the reason for each."""
    _write_or_show(find_missing_box_scores(source.only(seasons)), out)


def _correct(
    source: Store, target: Store, families: list[str], one_per_key: bool, **fields
) -> None:
    """Merge a feed's latest responses into a store."""
    changes = merge_corrections(source.read("payloads"), target, *families, **fields)
    if one_per_key:
        drop_repeats(target, *families)
    changes.groupBy("family", "action").count().show()


def _compact(target: Store, target_bytes: int) -> None:
    """Merge small files and split oversized files in a store's tables."""
    for table, n_files in compact_store(target, target_bytes, STORED_TABLES).items():
        print(f"{table}: {n_files} files replaced")


def _bucket_box_scores(source: Store, target: Store, buckets: int | None) -> None:
    """Sync a bucketed copy of a store's box scores so families join without a shuffle."""
    print("rewritten seasons:", *ColocatedBoxes(target).sync(source, buckets))


def _repair(source: Store, target: Store) -> None:
    """Write a new store with one repaired box score per family, game and team."""
    repair_store(source, target).groupBy("action").count().show()


def _import_csv(
    source: Store, target: Store, families: list[str], max_fields: int
) -> None:
    """Load per-season CSV files of games and box scores into a store, with all their columns."""
    replaced = exchange.import_folder(source.folder, target, families, max_fields)
    for table, seasons in replaced.items():
        print(f"{table}:", *seasons or ["unchanged"])


def _build_features(
    source: Store, target: Store, seasons: list[str] | None, **spec
) -> None:
    """Build team features from a store."""
    FeatureTable(target).build(source, FeatureSpec(**spec), seasons)


def _update_features(source: Store, target: Store, **options) -> None:
    """Update the feature table from its source store."""
    FeatureTable(target).update(source, **options).groupBy("change").count().show()


def _audit_features(source: Store, target: Store, out: str | None, **options) -> None:
    """List the stored features that differ from a rebuild, without modifying them."""
    _write_or_show(FeatureTable(target).audit(source, **options), out)


def _publish(source: Store, target: Store, **spec) -> None:
    """Publish a store's games and features together, as a new version if anything changed."""
    publication = Publication(target.spark, target.folder)
    print(
        "current version:",
        publish_features(source, publication, FeatureSpec(**spec)).number,
    )


def _manage_versions(target: Store, keep: int, restore: int | None) -> None:
    """Show the current published version and the directories no retained version references."""
    publication = Publication(target.spark, target.folder)
    current = publication.restore(restore) if restore else publication.current()
    print(
        f"current version: {current.number}",
        *publication.unused(keep),
        sep="\nunused: ",
    )


def _list_changes(source: Store, since: int | None, out: str | None) -> None:
    """List the published games and features that have changed since an earlier version."""
    publication = Publication(source.spark, source.folder)
    current = publication.current()
    baseline = publication.version(
        max(0, current.number - 1) if since is None else since
    )
    _write_or_show(diff_versions(baseline, current), out)


def _add_spans(source: Store, target: Store, spans: list[int]) -> None:
    """Add moving averages for additional spans to the feature table."""
    FeatureTable(target).add_spans(source, spans)


def _export_csv(source: Store, target: Store, single_file: bool) -> None:
    """Export stored features and their games as indexed CSV."""
    features = FeatureTable(source)
    exchange.export_games(features.games(), target.folder, single_file)
    exchange.export_features(features.read(), target.folder, single_file)


def _build_matrix(
    source: Store, target: Store, cutoff: date, team_columns: bool
) -> None:
    """Build the model matrix and standardized train and test tables from stored features."""
    features = FeatureTable(source)
    matrix = write_matrix(features, target, team_columns)
    write_training_set(matrix, features.spec(), target, cutoff)


def _train(
    source: Store,
    target: Store,
    cutoff: date,
    models: int,
    seed: int,
    team_identity: bool,
) -> None:
    """Train and save an ensemble of spread models on a store."""
    encoding = (
        snapshot(fit_team_encoding(source.games(), cutoff)) if team_identity else None
    )
    examples = training.load_examples(source, cutoff, encoding=encoding)
    for model in training.train_ensemble(
        examples, target, models, seed, encoding=encoding
    ):
        print(f"{model.best_round} trees, held-out RMSE {model.best_heldout_rmse}")


def _train_csv(
    games: str, features: str, target: Store, cutoff: date, models: int, seed: int
) -> None:
    """Train, save and evaluate an ensemble from exported games and features, without a store."""
    train_from_csv(games, features, target, cutoff, models, seed)
    target.spark.read.parquet(target.path("metrics")).orderBy("model").show(
        MAX_DISPLAY_ROWS
    )


def _export_model(source: Store, target: Store, cutoff: date, seed: int) -> None:
    """Fit a model with one-hot encoded teams; export it as a node table and a scoring pipeline."""
    spread_model_export(source.spark, source.folder, target.folder, cutoff, seed).show(
        MAX_DISPLAY_ROWS
    )


def _predict(source: Store, target: Store, cutoff: date) -> None:
    """Score a store's held-out games with the models saved in the target."""
    models = training.load_models(target)
    spec = training.load_feature_spec(target)
    encoding = training.load_team_encoding(target)
    examples = training.load_examples(
        source, cutoff, spec=spec, encoding=encoding, exact_held_out=True
    )
    predictions = training.write_predictions(
        examples.filter("held_out"), models, target
    )
    training.write_metrics(predictions, target).orderBy("model").show(MAX_DISPLAY_ROWS)


def _score(source: Store, target: Store, run_day: date) -> None:
    """Score upcoming games with the target's models and record the predictions in its ledger."""
    predictions = score_upcoming(source, target, run_day)
    PredictionLedger(target).record(predictions)
    predictions.drop("features_home", "features_away").orderBy("GAME_DATE").show(
        MAX_DISPLAY_ROWS
    )


def _settle(source: Store, target: Store) -> None:
    """Reconcile the target's prediction ledger with a store's game results."""
    PredictionLedger(target).settle(source.games()).show()


def _run_pipeline(
    source: Store, target: Store, run_day: date, cutoff: date, seed: int
) -> None:
    """Run the pipeline from ingestion to prediction, skipping completed stages."""
    run_all(source, target, run_day, cutoff, seed).show(MAX_DISPLAY_ROWS)


def _run_stream(
    job: str,
    source: Store,
    target: Store,
    run_day: date,
    cutoff: date,
    every: str | None,
    **fields,
) -> None:
    """Start or resume a streaming job. Scoring uses the features and models in the target."""
    if job == "games":
        query = start_game_pairing(
            read_stream(source, "game_log"), target, run_day, every
        )
    elif job == "team-form":
        box_scores = read_stream(source, "box_traditional")
        query = start_team_form(box_scores, source.games(), target, every)
    elif job == "scoring":
        query = start_scoring(read_stream(source, "games"), target, cutoff, every)
    elif job == "box-load":
        query = start_box_load(read_stream(source, "payloads"), target, every, **fields)
    else:
        start_functions = {
            "box-assembly": start_box_assembly,
            "fetch-health": start_fetch_health,
        }
        query = start_functions[job](read_stream(source, "payloads"), target, every)
    query.awaitTermination()


def _run_query(name: str, source: Store, out: str | None) -> None:
    """Run a predefined query."""
    _write_or_show(find_query(name)(source.spark, source.folder), out)


def _write_or_show(df: DataFrame, out: str | None) -> None:
    if out:
        df.write.parquet(out)
    else:
        df.show(MAX_DISPLAY_ROWS)


COMMANDS = {
    "ingest": (
        _ingest,
        "source target --run-day --seasons --extracts --all-fields --max-fields",
    ),
    "loads": (_show_loads, "source"),
    "backlog": (_list_backlog, "source --seasons --out"),
    "correct": (
        _correct,
        "source target --families --one-per-key --all-fields --max-fields",
    ),
    "compact": (_compact, "target --target-bytes"),
    "colocate": (_bucket_box_scores, "source target --buckets"),
    "repair": (_repair, "source target"),
    "import-csv": (_import_csv, "source target --families --max-fields"),
    "features": (
        _build_features,
        "source target --seasons --spans --shift --ratios --families",
    ),
    "update-features": (_update_features, "source target --seasons --thorough"),
    "audit-features": (_audit_features, "source target --seasons --out"),
    "publish": (_publish, "source target --spans --shift --ratios --families"),
    "versions": (_manage_versions, "target --keep --restore"),
    "changes": (_list_changes, "source --since --out"),
    "add-spans": (_add_spans, "source target --spans"),
    "export-csv": (_export_csv, "source target --single-file"),
    "matrix": (_build_matrix, "source target --cutoff --team-columns"),
    "train": (_train, "source target --cutoff --models --seed --team-identity"),
    "train-csv": (_train_csv, "games features target --cutoff --models --seed"),
    "export-model": (_export_model, "source target --cutoff --seed"),
    "predict": (_predict, "source target --cutoff"),
    "score": (_score, "source target --run-day"),
    "settle": (_settle, "source target"),
    "run": (_run_pipeline, "source target --run-day --cutoff --seed"),
    "stream": (
        _run_stream,
        "job source target --run-day --cutoff --every --extracts --all-fields --max-fields",
    ),
    "query": (_run_query, "name source --out"),
}


def find_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """Look up a query in :mod:`courtform.plans` by its ``<module>.<function>`` name."""
    module, _, function = name.partition(".")
    return getattr(importlib.import_module(f"courtform.plans.{module}"), function)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="courtform")
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for name, (command, options) in COMMANDS.items():
        subparser = subcommands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options.split():
            subparser.add_argument(option, **OPTIONS[option])

    args = vars(parser.parse_args(argv))
    spark = spark or build_session()
    for arg_name in args.keys() & {"source", "target"}:
        args[arg_name] = Store(spark, args[arg_name])
    if args.pop("extracts", False):
        args["source"] = ExtractFeed(spark, args["source"].folder)
    args.pop("command")(**args)
