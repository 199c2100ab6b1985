"""Chat formatting that renders a conversation from each participant's perspective.

Each speaker in turn becomes the assistant, the others become named users, and the loss mask covers
only that speaker's turns. Uses only built-in Spark expressions and a single shuffle.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtform.llm.columns import clean_text
from courtform.operators.keyed import join_lookup
from courtform.operators.series import Series, position, lookback_lag

UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatFormat:
    """A chat template that renders each turn as ``<opening><header>\\n<text><closing>\\n``.

    The header is ``assistant``, ``system`` or ``user name=<speaker>``. Every participant gets the
    whole conversation. Conversations over ``part_chars`` characters are split into several rows at
    turn boundaries, so they need not fit in one row or task. Concatenating the parts in order gives
    the full text.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    system_speaker: str = "system"
    part_chars: int = 1 << 23

    def __post_init__(self):
        if self.part_chars < 1 or min(len(self.opening), len(self.closing)) < 2:
            raise ValueError(f"invalid settings: {self}")

    def rotate(self, turns: DataFrame, speaker_column: str = "role") -> DataFrame:
        """Build one training example per conversation and participant, with one row per ``part``.

        ``turns`` has ``conv_id``, ``turn``, ``text`` and the ``speaker_column``. The result has
        ``conv_id``, ``part``, ``perspective``, ``n_turns``, the rendered ``text``, ``turn_mask``
        (whether each turn is the assistant's) and ``loss_spans``: the assistant's texts with their
        closing markers, as zero-based, end-exclusive code point offsets.

        Turns are ordered by number, nulls last, then by speaker and text. Duplicate rows are
        dropped. Rows with a null ``conv_id`` form one conversation, a null speaker becomes
        ``unknown``, and null text is treated as empty. The system is not a participant; a
        system-only conversation is emitted once, with a null perspective and no spans. Markers
        inside a text or name are escaped so that speakers cannot inject turns.
        """
        series = self._rendered(turns, speaker_column)
        speakers_per_part = F.collect_list(F.array_distinct("turns.speaker"))
        speakers = F.array_distinct(
            F.flatten(speakers_per_part.over(Window.partitionBy("conversation")))
        )
        perspectives = self._parts(series.short).withColumn("speakers", speakers)
        participants = F.explode_outer(F.array_remove("speakers", self.system_speaker))
        perspectives = perspectives.withColumn("perspective", participants).drop(
            "speakers"
        )
        if series.long is not None:
            non_system_turns = series.long.filter(
                F.col("said.speaker") != self.system_speaker
            )
            participant_lookup = non_system_turns.selectExpr(
                "conversation", "said.speaker AS perspective"
            ).distinct()
            perspectives = perspectives.unionByName(
                join_lookup(
                    self._parts(series.long), participant_lookup, ["conversation"]
                )
            )
        return perspectives.select(
            "conversation.conv_id", "part", "perspective", *self._example()
        )

    def _rendered(self, turns: DataFrame, speaker_column: str) -> Series:
        """Deduplicate turns and add their non-assistant ``header``, ``body`` and offset ``at``."""
        rows = turns.select(
            F.struct("conv_id").alias("conversation"),
            F.struct(
                F.isnull("turn").alias("unnumbered"),
                "turn",
                F.coalesce(
                    F.col(speaker_column).cast("string"), F.lit(UNKNOWN_SPEAKER)
                ).alias("speaker"),
                clean_text().alias("text"),
            ).alias("said"),
            # Tiebreaker for duplicate rows, so that any number of them can be split across blocks.
            F.monotonically_increasing_id().alias("copy"),
        )
        name = F.regexp_replace(self._defused(F.col("said.speaker")), r"(?U)\s", "_")
        is_system = F.col("said.speaker") == self.system_speaker
        role = F.when(is_system, "system").otherwise(
            F.concat(F.lit("user name="), name)
        )
        message_columns = {
            "header": F.concat(F.lit(self.opening), role, F.lit("\n")),
            "body": F.concat(self._defused(F.col("said.text")), F.lit(self.closing)),
        }
        return (
            Series.of(rows, ["conversation"], ["said", "copy"])
            .looking_back(before=lookback_lag("said"))
            .map(
                lambda df: df.filter("NOT said <=> before")
                .drop("before")
                .withColumns(message_columns)
            )
            .looking_back(at=position(F.length("header") + F.length("body") + 1))
        )

    def _parts(self, rendered: DataFrame) -> DataFrame:
        part = F.expr(f"at DIV {self.part_chars}").alias("part")
        sorted_turns = F.sort_array(
            F.collect_list(F.struct("at", "said.speaker", "header", "body"))
        )
        return rendered.groupBy("conversation", part).agg(sorted_turns.alias("turns"))

    def _example(self) -> list[Column]:
        """Render a part's ``turns`` from one ``perspective``. Only that speaker's headers change."""
        assistant_header = f"{self.opening}assistant\n"

        def is_assistant(turn: Column) -> Column:
            return turn["speaker"].eqNullSafe(F.col("perspective"))

        def render_turn(turn: Column) -> Column:
            header = F.when(is_assistant(turn), assistant_header).otherwise(
                turn["header"]
            )
            return F.concat(header, turn["body"], F.lit("\n"))

        def build_loss_span(turn: Column, assistant_turn_index: Column) -> Column:
            shift = assistant_turn_index * (
                len(assistant_header) - F.length(turn["header"])
            )
            start = (
                turn["at"] - F.col("turns")[0]["at"] + shift + len(assistant_header)
            ).cast("int")
            return F.struct(
                start.alias("start"), (start + F.length(turn["body"])).alias("end")
            )

        return [
            F.size("turns").alias("n_turns"),
            F.array_join(F.transform("turns", render_turn), "").alias("text"),
            F.transform("turns", is_assistant).alias("turn_mask"),
            F.transform(F.filter("turns", is_assistant), build_loss_span).alias(
                "loss_spans"
            ),
        ]

    def _defused(self, text: Column) -> Column:
        """Escape each marker in the text by inserting a space after its first character."""
        markers = (self.opening, self.closing)
        pattern = "|".join(
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})" for marker in markers
        )
        return F.regexp_replace(text, pattern, "$0 ")
