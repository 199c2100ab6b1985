"""PII detection by bootstrapping from seeds (based on Agichtein and Gravano, 2000).

Seeds are fixed-format addresses and numbers, plus codes that follow a cue word such as "password".
Their context words become patterns, such as "reach me at _". Patterns and the distinct tokens they
match (instances) form a bipartite graph that is scored iteratively: confidence propagates from
known instances to their patterns, and from trusted patterns to tokens that match no fixed format.
Those tokens are then flagged wherever they occur. A token that does not look like a code, because
it is short or purely alphabetic, is flagged where it fills the slot of a trusted pattern.

A pattern's confidence is ``known / (known + unknown_weight * unknown + misses + 1)``, where
``known`` sums its known instances' confidence, ``unknown`` counts the others, and ``misses`` counts
occurrences of its phrase next to ordinary text across the corpus, so "of the _" is never trusted.
Duplicate texts count once, for both hits and misses. The graph remains a DataFrame throughout.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice, repeat

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtform.llm.columns import clean_text, let, text_key, row_as_struct
from courtform.llm.identifiers import (
    BASE_KINDS,
    KINDS,
    Span,
    find_base_spans,
    find_candidate_spans,
    extract_contexts,
    find_slot_spans,
)
from courtform.llm.joins import prepare_build_side, materialize_and_check_broadcast
from courtform.operators.keyed import join_lookup
from courtform.session import snapshot

CONTEXT_WORD = r"[\p{L}\p{N}]+"

# Keywords that typically precede an identifier or a credential.
CUE_WORDS = ("account", "iban", "key", "passport", "password", "secret", "ssn", "token")

SPAN_FIELDS = "start:int, kind:int, end:int"

# A fixed-width encoding allows random access by code point. The decoder consumes a leading byte
# order mark, so one is prepended to each substring.
FIXED_WIDTH = "UTF-32"
CODE_POINT_BYTES = 4
BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class BootstrapResult:
    """The PII and patterns found by bootstrapping over a corpus.

    ``scanned`` holds each row's mentions, ``patterns`` the ``side``, ``phrase`` and ``confidence``
    of trusted patterns, and ``instances`` the hashes of all tokens classified as PII.
    ``slots`` holds the ``text_key`` and ``span`` of tokens that are PII only at that position.
    """

    scanned: DataFrame
    patterns: DataFrame
    instances: DataFrame
    slots: DataFrame

    def spans(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``).

        Offsets are in code points. Spans are sorted by start, then kind. Learned spans have the
        kind ``identifier``. Null, empty or PII-free text has no spans.
        """
        seeds = F.filter("mentions.span", _is_base_kind)
        sorted_spans = F.sort_array(F.concat(seeds, F.coalesce("learned", F.array())))

        def with_kind_name(span: Column) -> Column:
            kind = F.lit(list(KINDS))[span["kind"]].alias("kind")
            return F.struct(
                kind, span["start"].alias("start"), span["end"].alias("end")
            )

        joined = join_lookup(self.scanned, self._learned_spans(), ["text_key"])
        return joined.select(
            "doc_id", F.transform(sorted_spans, with_kind_name).alias("spans")
        )

    def redact(self, docs: DataFrame, length_column: str | None = None) -> DataFrame:
        """Replace each span in the scanned ``docs`` with a placeholder such as ``[EMAIL]``.

        All rows are preserved, and null text stays null. If ``docs`` has ``length_column``, it is
        recomputed for redacted rows. All other columns are unchanged.
        """
        joined = join_lookup(
            docs.select(text_key(), row_as_struct()),
            prepare_build_side(self._cuts()),
            ["text_key"],
        )

        def with_text(text: Column) -> Column:
            row = F.col("row").withField("text", text)
            if length_column not in docs.columns:
                return row
            length = F.length(text).cast(docs.schema[length_column].dataType)
            return row.withField(length_column, length)

        redacted_row = let(_redact_text(clean_text("row.text")), with_text)
        row = F.when(F.isnotnull("cuts"), redacted_row).otherwise(F.col("row"))
        return joined.select(F.inline(F.array(row)))

    def _cuts(self) -> DataFrame:
        """Return the redactions (``cuts``) and ``tail`` offset for each distinct text with spans.

        Each cut keeps the text from ``clean`` to ``start`` and appends a ``kind`` placeholder. Text
        from ``tail`` onward is kept. Overlapping spans are merged and take the first span's kind.
        """
        seeds = self.scanned.select(
            "text_key", F.inline(F.filter("mentions.span", _is_base_kind))
        )
        learned = self._learned_spans().select("text_key", F.inline("learned"))
        window = Window.partitionBy("text_key").orderBy(*Span._fields)
        prev_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
        spans = (
            seeds.union(learned)
            .distinct()
            .withColumn("clean", F.coalesce(prev_end, F.lit(0)))
        )
        cut = F.when(
            F.col("start") >= F.col("clean"), F.struct("clean", "start", "kind")
        )
        cuts = F.sort_array(F.collect_list(cut)).alias("cuts")
        return spans.groupBy("text_key").agg(cuts, F.max("end").alias("tail"))

    def _learned_spans(self) -> DataFrame:
        mentions = self.scanned.select("text_key", F.inline("mentions"))
        candidates = mentions.filter(~_is_base_kind(F.col("span"))).select(
            "text_key", "span", "instance"
        )
        matches = join_lookup(candidates, self.instances, ["instance"], "inner")
        matches = matches.select("text_key", "span").union(self.slots)
        return matches.groupBy("text_key").agg(F.collect_set("span").alias("learned"))


@dataclass(frozen=True)
class Bootstrapper:
    """Learns PII patterns, trusting those that reach ``min_support`` and ``min_confidence``.

    Support is a pattern's number of known instances. An instance's confidence is the probability
    that at least one of its trusted patterns is correct, times ``decay``, so confidence decreases
    with distance from the seeds. Learning stops when an iteration finds no new instances, or at the
    ``iterations`` limit. A word in ``cues`` contributes seeds only if it is followed by codes more
    often than by ordinary words in the corpus.
    """

    cues: Sequence[str] = CUE_WORDS
    iterations: int | None = None
    min_support: int = 3
    min_confidence: float = 0.6
    unknown_weight: float = 0.1
    decay: float = 0.9

    def learn(self, docs: DataFrame, seeds: DataFrame | None = None) -> BootstrapResult:
        """Bootstrap over all of ``docs``. ``seeds`` may add known tokens in a ``value`` column."""
        scanned = snapshot(
            docs.select("doc_id", text_key(), _extract_mentions().alias("mentions"))
        )
        mentions = scanned.select("text_key", F.inline("mentions"))
        texts = _with_duplicate_counts(docs, scanned)
        graph = self._graph(mentions.distinct(), texts)
        cue_edges = graph.filter(
            (F.col("side") == "before") & F.col("phrase").isin(list(self.cues))
        )
        seed_instances = mentions.filter(_is_base_kind(F.col("span"))).select(
            "instance"
        )
        seed_instances = seed_instances.union(cue_edges.select("instance"))
        if seeds is not None:
            seed_instances = seed_instances.union(
                seeds.select(F.xxhash64(F.col("value").cast("string")))
            )
        known = snapshot(seed_instances.distinct().withColumn("belief", F.lit(1.0)))

        patterns = self._trusted_patterns(graph, known)
        for _ in islice(repeat(None), self.iterations):
            patterns = snapshot(patterns)
            if patterns.isEmpty():
                break
            prev_known = known
            known = snapshot(self._believed_instances(graph, patterns, known))
            if known.count() == prev_known.count():
                break
            patterns = self._trusted_patterns(graph, known)
        trusted = patterns.select("side", "phrase").union(
            cue_edges.select("side", "phrase")
        )
        return BootstrapResult(
            scanned,
            patterns,
            known,
            _find_slot_matches(snapshot(trusted.distinct()), texts),
        )

    def _graph(self, mentions: DataFrame, texts: DataFrame) -> DataFrame:
        """Build the instance-pattern edges, pruning patterns that can never become trusted."""
        edges = mentions.select("instance", F.inline("patterns"))
        edges = snapshot(edges.groupBy("side", "phrase", "instance").count())
        patterns = edges.groupBy("side", "phrase").agg(
            F.count("*").alias("instances"), F.sum("count").alias("hits")
        )
        patterns = snapshot(patterns.filter(F.col("instances") >= self.min_support))
        stats = patterns.join(
            _count_phrase_occurrences(patterns.select("phrase"), texts), "phrase"
        )
        stats = stats.withColumn("misses", F.expr("greatest(occurrences - hits, 0)"))
        candidates = stats.filter(
            F.expr("instances / (instances + misses)") >= self.min_confidence
        )
        candidates = candidates.select("side", "phrase", "misses")
        return snapshot(
            join_lookup(edges.drop("count"), candidates, ["side", "phrase"], "inner")
        )

    def _trusted_patterns(self, graph: DataFrame, known: DataFrame) -> DataFrame:
        evidence = F.sum("belief")
        support = F.count("belief")
        penalty = self.unknown_weight * (F.count("*") - support) + F.max("misses") + 1
        scored = join_lookup(graph, known, ["instance"]).groupBy("side", "phrase")
        scored = scored.agg(
            support.alias("support"),
            (evidence / (evidence + penalty)).alias("confidence"),
        )
        has_min_support = F.col("support") >= self.min_support
        return scored.filter(
            has_min_support & (F.col("confidence") >= self.min_confidence)
        )

    def _believed_instances(
        self, graph: DataFrame, patterns: DataFrame, known: DataFrame
    ) -> DataFrame:
        noisy_or = 1 - F.product(1 - F.col("confidence"))
        matches = join_lookup(graph, patterns, ["side", "phrase"], "inner").groupBy(
            "instance"
        )
        beliefs = matches.agg((self.decay * noisy_or).alias("belief")).unionByName(
            known
        )
        return beliefs.groupBy("instance").agg(F.max("belief").alias("belief"))


def _redact_text(text: Column) -> Column:
    """Apply the row's ``cuts`` to ``text``, in time linear in the text length."""
    placeholders = F.lit([f"[{kind.upper()}]" for kind in KINDS])

    def apply_cuts(encoded: Column) -> Column:
        def decode_slice(start: Column, stop: Column) -> Column:
            slice_bytes = F.substring(
                encoded, CODE_POINT_BYTES * start + 1, CODE_POINT_BYTES * (stop - start)
            )
            return F.decode(F.concat(F.lit(BYTE_ORDER_MARK), slice_bytes), FIXED_WIDTH)

        def render_cut(cut: Column) -> Column:
            return F.concat(
                decode_slice(cut["clean"], cut["start"]), placeholders[cut["kind"]]
            )

        end = (F.octet_length(encoded) / CODE_POINT_BYTES).cast("int")
        return F.concat(
            F.array_join(F.transform("cuts", render_cut), ""),
            decode_slice(F.col("tail"), end),
        )

    return let(F.encode(text, FIXED_WIDTH), apply_cuts)


def _extract_mentions() -> Column:
    """Extract the ``span``, ``instance`` hash and ``patterns`` of each seed and candidate."""
    text_fields = [(name, pa.string()) for name in ("before", "token", "after")]
    span_type = pa.struct([(name, pa.int32()) for name in Span._fields])
    result_type = pa.list_(pa.struct([("span", span_type), *text_fields]))

    def scan(text: str) -> list[tuple]:
        seeds = find_base_spans(text)
        spans = [*seeds, *find_candidate_spans(text, seeds)]
        return [
            (tuple(span), before, text[span.start : span.end], after)
            for span, (before, after) in zip(spans, extract_contexts(text, spans))
        ]

    fields = f"span:struct<{SPAN_FIELDS}>, before:string, token:string, after:string"

    @F.arrow_udf(f"array<struct<{fields}>>")
    def find_mentions(texts: pa.Array) -> pa.Array:
        chunks = [pa.array([scan(text.as_py())], result_type) for text in texts]
        return pa.chunked_array(chunks, result_type).combine_chunks()

    def build_mention_struct(mention: Column) -> Column:
        return F.struct(
            mention["span"].alias("span"),
            F.xxhash64(mention["token"]).alias("instance"),
            _extract_context_patterns(
                _extract_words(mention["before"]), _extract_words(mention["after"])
            ).alias("patterns"),
        )

    return F.transform(find_mentions(clean_text()), build_mention_struct)


def _extract_context_patterns(before: Column, after: Column) -> Column:
    """Return the unigram and bigram before a token and the bigram after it, where present."""

    def build_pattern(side: str, words: Column, start: int, count: int) -> Column:
        phrase = F.when(
            F.size(words) >= count, F.array_join(F.slice(words, start, count), " ")
        )
        return F.struct(F.lit(side).alias("side"), phrase.alias("phrase"))

    patterns = F.array(
        build_pattern("before", before, -1, 1),
        build_pattern("before", before, -2, 2),
        build_pattern("after", after, 1, 2),
    )
    return F.filter(patterns, lambda pattern: pattern["phrase"].isNotNull())


def _with_duplicate_counts(docs: DataFrame, scanned: DataFrame) -> DataFrame:
    """Return each row's ``text_key``, ``text`` and count of rows with that text (``copies``)."""
    duplicate_counts = scanned.groupBy("text_key").count().filter("count > 1")
    texts = docs.select(text_key(), clean_text().alias("text"))
    texts = join_lookup(texts, prepare_build_side(duplicate_counts), ["text_key"])
    return texts.selectExpr("text_key", "text", "coalesce(count, 1) AS copies")


def _find_slot_matches(patterns: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the ``text_key`` and ``span`` of tokens outside the graph that fill a pattern's slot.

    Ordinary prose, as in "a token of thanks", is excluded. A word counts as prose if it is not
    delimited as a value and occurs in the corpus more often outside the slots than in them.
    """
    if patterns.isEmpty():
        null_span = F.lit(None).cast(f"struct<{SPAN_FIELDS}>").alias("span")
        return texts.select("text_key", null_span).limit(0)
    phrases = _explode_phrases(texts, "text_key")
    lookup, can_broadcast = materialize_and_check_broadcast(
        patterns.groupBy("phrase").agg(F.collect_set("side").alias("sides"))
    )
    matches = join_lookup(
        phrases, F.broadcast(lookup) if can_broadcast else lookup, ["phrase"], "inner"
    )
    patterns_by_text = matches.groupBy("text_key").agg(
        F.expr("collect_set(struct(sides, phrase)) AS own")
    )
    joined = join_lookup(
        texts, prepare_build_side(patterns_by_text), ["text_key"], "inner"
    )
    fillers = joined.select(
        "text_key", F.inline(_extract_slot_fillers(F.col("text"), F.col("own")))
    ).distinct()
    fillers = snapshot(
        fillers.withColumn("phrase", F.array_join(_extract_words(F.col("token")), " "))
    )

    undelimited = fillers.filter("NOT is_value")
    if not undelimited.isEmpty():
        counts = fillers.groupBy("phrase").count()
        counts = counts.join(
            _count_phrase_occurrences(undelimited.select("phrase"), texts), "phrase"
        )
        prose_phrases = counts.filter("occurrences - count > count").select("phrase")
        non_prose = join_lookup(undelimited, prose_phrases, ["phrase"], "left_anti")
        fillers = snapshot(fillers.filter("is_value").unionByName(non_prose))
    return fillers.select("text_key", "span")


def _extract_slot_fillers(text: Column, patterns: Column) -> Column:
    """Extract the ``span``, ``token`` and ``is_value`` flag for each pattern slot in the text."""
    span_type = pa.struct([(name, pa.int32()) for name in Span._fields])
    filler_type = pa.struct(
        [("span", span_type), ("token", pa.string()), ("is_value", pa.bool_())]
    )

    def scan(text: str, row_patterns: list[dict]) -> list[tuple]:
        matches = find_slot_spans(
            text, {(side, p["phrase"]) for p in row_patterns for side in p["sides"]}
        )
        return [
            (tuple(span), text[span.start : span.end], is_value)
            for span, is_value in matches
        ]

    @F.arrow_udf(
        f"array<struct<span:struct<{SPAN_FIELDS}>, token:string, is_value:boolean>>"
    )
    def find_fillers(texts: pa.Array, patterns: pa.Array) -> pa.Array:
        fillers = (
            scan(text.as_py(), row_patterns.as_py())
            for text, row_patterns in zip(texts, patterns)
        )
        return pa.array(fillers, pa.list_(filler_type))

    return find_fillers(text, patterns)


def _explode_phrases(texts: DataFrame, keep_col: str) -> DataFrame:
    """Explode texts into one row per unigram or bigram ``phrase``, retaining ``keep_col``."""
    words = texts.select(keep_col, _extract_words(F.col("text")).alias("word"))
    pairs_expr = "inline(arrays_zip(word, slice(word, 2, size(word)))) AS (one, next)"
    pairs = words.selectExpr(keep_col, pairs_expr)
    return pairs.selectExpr(
        keep_col, "explode(array(one, one || ' ' || next)) AS phrase"
    )


def _count_phrase_occurrences(target_phrases: DataFrame, texts: DataFrame) -> DataFrame:
    """Count occurrences of each target unigram or bigram ``phrase`` across distinct texts.

    Dividing by the number of copies counts each text once without a shuffle to deduplicate them.
    """
    phrases = _explode_phrases(texts, "copies")
    target_phrases, can_broadcast = materialize_and_check_broadcast(
        target_phrases.distinct()
    )
    if can_broadcast:
        matches = phrases.join(F.broadcast(target_phrases), "phrase", "left_semi")
        counts = matches.groupBy("phrase", "copies").count()
    else:
        counts = phrases.groupBy("phrase", "copies").count()
        counts = join_lookup(counts, target_phrases, ["phrase"], "left_semi")
    return counts.groupBy("phrase").agg(F.expr("sum(count DIV copies) AS occurrences"))


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(CONTEXT_WORD), 0)


def _is_base_kind(span: Column) -> Column:
    return span["kind"] < len(BASE_KINDS)
