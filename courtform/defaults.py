"""Default argument values shared by jobs and queries."""

from datetime import date

# Games dated on the run day may be unfinished and are not loaded.
RUN_DAY = date(2026, 4, 21)

# Run day of the previous load, which produced the store's state before the feed is ingested.
PREVIOUS_RUN_DAY = date(2025, 12, 22)

# Games before the cutoff are used for training; games on or after it are held out.
CUTOFF = date(2024, 8, 1)

# Hyperparameter searches train on games before this date and validate from it up to the cutoff.
VALIDATION_START = date(2023, 8, 1)

# Spans of the weighted moving averages, in games.
SPANS = (50, 25, 10)

# Minimum games played in a season before a team's form is considered reliable.
WARM_UP_GAMES = 10

# A game with more prior games than this is flagged as a playoff game.
REGULAR_SEASON_GAMES = 82

# Team code shared by multiple touring teams.
TOURING_CODE = "TOUR"

# Maximum undeclared fields per family. Exceeding it means the feed uses data as field names.
MAX_FIELDS = 2_000

# A request is abandoned after this many attempts.
MAX_ATTEMPTS = 10

SEED = 7
