"""Errors that callers may want to handle."""


class NoTrainingRows(ValueError):
    """Raised when the training set is empty."""

    def __init__(self):
        super().__init__(
            "no game is left to train on; move the cutoff or load earlier seasons"
        )
