"""Report missing box scores from a store's own tables, without rereading or decoding responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtform.defaults import MAX_ATTEMPTS
from courtform.functions.columns import is_scored
from courtform.operators.box_scores import find_missing_games, get_stored_games
from courtform.schema import FAMILY_GAME_KEY, GAME_KEY
from courtform.sources.response_ledger import ResponseLedger
from courtform.sources.store import Store


def find_missing_box_scores(store: Store) -> DataFrame:
    """Return one row per family and game with no box score, with the reason in ``state``.

    If a valid response is pending, the state is ``no_game`` while the game is missing from the log,
    then ``ready`` until the next load. If all responses were quarantined, it is ``gave_up`` when
    the latest reached the attempt limit and ``failing`` otherwise. If there are no responses, it is
    ``unfetched``, or ``unplayed`` when the game is missing a score.
    """
    store = store.or_empty()
    stored = get_stored_games(store.boxes())
    missing = find_missing_games(
        store.games().select(*GAME_KEY, is_scored().alias("is_scored")), stored
    )
    pending = (
        ResponseLedger.of(store)
        .waiting()
        .groupBy(*FAMILY_GAME_KEY)
        .agg(F.count("*").alias("n_waiting"))
        .join(stored, FAMILY_GAME_KEY, "left_anti")
    )
    latest_exprs = (
        F.max_by(name, "payload_id").alias(f"last_{name}")
        for name in ("reason", "attempt")
    )
    quarantined = store.read("quarantine").groupBy(*FAMILY_GAME_KEY)
    quarantined = quarantined.agg(F.count("*").alias("n_unusable"), *latest_exprs)
    state = (
        F.when(F.isnull("is_scored"), "no_game")
        .when(F.isnotnull("n_waiting"), "ready")
        .when(F.col("last_attempt") >= MAX_ATTEMPTS, "gave_up")
        .when(F.isnotnull("n_unusable"), "failing")
        .when(F.col("is_scored"), "unfetched")
        .otherwise("unplayed")
    )
    backlog = missing.join(pending, FAMILY_GAME_KEY, "full").join(
        quarantined, FAMILY_GAME_KEY, "left"
    )
    backlog = backlog.withColumn("state", state).fillna(0, ["n_waiting", "n_unusable"])
    return backlog[
        "family", "season", "gameId", "state", "n_waiting", "n_unusable", "last_reason"
    ]
