"""Allow or block pages by host and path rules, using a sort-merge range join.

In reverse domain notation, such as ``org.example.blog.``, each parent domain is a prefix of the
host. A domain and its subdomains therefore form one interval of the sorted keys, as do all paths
with a given prefix. These intervals are nested or disjoint, so those containing a key form a stack.
One sweep matches hosts to rule domains, and a second matches rule paths within those domains.

The rule and URL tables can both be of any size, and only built-in Spark expressions are used.
URLs are deduplicated before the sort, and a host with many pages spans many sorted blocks.
"""

import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtform.llm.columns import clean_text, row_as_struct
from courtform.llm.joins import prepare_build_side
from courtform.operators.keyed import join_lookup, union_by_name
from courtform.operators.series import Series, lookback_max, total
from courtform.session import snapshot
from courtform.sources.parquet import create_local_dataframe

ALLOW, BLOCK = "allow", "block"
URL_COLUMNS = ["host", "path"]

HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
HOST_STRIP_PATTERN = r"(?s)\A.*@|\.?(:[0-9]*+)?\z"

# This byte never occurs in UTF-8, so a prefix followed by it sorts after all keys with that prefix.
MAX_KEY_SENTINEL = b"\xff"

# This character never occurs in a host or a path.
SEPARATOR = "#"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Create a small rule table from tuples such as ``("block", "example.org/private/")``."""
    rules = list(rules)
    columns = {
        "verdict": [rule[0] for rule in rules],
        "rule": [rule[1] for rule in rules],
    }
    return create_local_dataframe(
        spark, {name: pa.array(values, pa.string()) for name, values in columns.items()}
    )


@dataclass(frozen=True)
class UrlFilter:
    """Filters URLs by ``rules``, a table of ``verdict`` and ``rule`` (a host followed by a path).

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest matching rule wins, with ties going to the longer host. A rule listed with both verdicts
    blocks; one without a host, or with any other verdict, is ignored. Unmatched URLs get the
    ``default`` verdict.

    Host matching is ASCII case-insensitive; path matching is exact. With ``bare_hosts``,
    credentials, the port and a trailing dot are ignored, so they cannot be used to bypass a rule.
    """

    rules: DataFrame
    default: str = ALLOW
    bare_hosts: bool = False

    def __post_init__(self):
        if self.default not in (ALLOW, BLOCK):
            raise ValueError(
                f"the default must be {ALLOW!r} or {BLOCK!r}, got {self.default!r}"
            )

    def judge(
        self, pages: DataFrame, passthrough: Sequence[Column | str] = ("page_id",)
    ) -> DataFrame:
        """Return the ``passthrough`` columns, ``host``, ``path``, matched ``rule`` and ``verdict``.

        The host follows the first ``://`` of the ``url``, and the path ends at ``?`` or ``#``. Both
        are empty if the URL is null or has no ``://``. Duplicate rows are preserved.
        """
        parsed = pages.select(F.struct(*passthrough).alias("carried"), *_parse_url())
        with_rules = join_lookup(parsed, self._winners(parsed), URL_COLUMNS)
        verdict = F.coalesce("verdict", F.lit(self.default)).alias("verdict")
        return with_rules.select("carried.*", *URL_COLUMNS, "rule", verdict)

    def keep_allowed(self, pages: DataFrame) -> DataFrame:
        """Return the rows whose ``url`` is allowed, unchanged."""
        parsed = pages.select(row_as_struct(), *_parse_url())
        overrides = (
            self._winners(parsed)
            .filter(F.col("verdict") != self.default)
            .select(*URL_COLUMNS)
        )
        join_type = "left_anti" if self.default == ALLOW else "left_semi"
        return join_lookup(
            parsed, prepare_build_side(overrides), URL_COLUMNS, join_type
        ).select("row.*")

    def _winners(self, parsed: DataFrame) -> DataFrame:
        """Return the best ``rule`` and its ``verdict`` for each distinct matched host and path."""
        rules = _parse_rules(self.rules)
        urls = parsed.select(*URL_COLUMNS).distinct()
        host = (
            F.regexp_replace("host", HOST_STRIP_PATTERN, "")
            if self.bare_hosts
            else F.col("host")
        )
        domains = rules.selectExpr("domain AS key", "domain AS value").distinct()
        domain_matches = match_prefixes(
            urls.withColumn("key", _reverse_host(host)), domains, URL_COLUMNS
        )

        join_key = F.concat("domain", F.lit(SEPARATOR), "path").alias("key")
        points = domain_matches.select(
            *URL_COLUMNS, F.explode("active").alias("domain")
        )
        precedence = F.length("rule").alias("length"), F.length("domain").alias(
            "host_length"
        )
        paths = rules.select(
            join_key, F.struct(*precedence, "rule", "verdict").alias("value")
        )
        path_matches = match_prefixes(
            points.select(*URL_COLUMNS, join_key), paths, ["host"], top_only=True
        )
        best_matches = path_matches.filter(F.size("active") > 0).groupBy(*URL_COLUMNS)
        best_matches = best_matches.agg(F.max(F.col("active")[0]).alias("best"))
        return best_matches.select(*URL_COLUMNS, "best.rule", "best.verdict")


def match_prefixes(
    points: DataFrame,
    prefixes: DataFrame,
    tiebreakers: Sequence[str],
    top_only: bool = False,
) -> DataFrame:
    """Add ``active`` to ``points``: the ``value`` of each prefix matching the key, shortest first.

    Both tables have a string ``key``, which is unique in ``prefixes``. The ``tiebreakers`` columns
    distinguish points with the same key. Points and interval bounds are globally sorted together,
    and each point takes the stack as of the preceding bound. With ``top_only``, only the longest
    matching prefix is returned.
    """
    point_events = points.select(
        F.col("key").cast("binary").alias("bound"), F.struct("*").alias("point")
    )
    events = union_by_name([point_events, _build_prefix_stacks(prefixes, top_only)])
    is_point = F.isnotnull("point")
    order_by = ["bound", is_point, *(F.col("point")[name] for name in tiebreakers)]
    latest_stack = lookback_max(F.when(~is_point, F.struct("bound", "active")))
    forward_filled = (
        Series.in_blocks(events, [], order_by).looking_back(last=latest_stack).rows()
    )
    active = F.coalesce("last.active", F.array()).alias("active")
    return forward_filled.filter(is_point).select("point.*", active)


def _build_prefix_stacks(prefixes: DataFrame, top_only: bool) -> DataFrame:
    """Return each interval ``bound`` with the stack of values ``active`` from that bound onward.

    Stacks are built by pointer jumping: the stack below an entry is the one left after popping it.
    Each join adds that stack, doubling the resolved depth, so 1,000 nested rules take ten joins.
    """
    end_bound = F.concat("top.bound", F.lit(MAX_KEY_SENTINEL)).alias("rest")
    active = F.array_compact(F.array("top.value")).alias("active")
    stacks = _tops(prefixes).select("bound", "depth", active, end_bound)
    while (
        not top_only
        and not (stacks := snapshot(stacks)).filter("size(active) < depth").isEmpty()
    ):
        parent_stacks = stacks.selectExpr(
            "bound AS rest", "struct(active, rest) AS below"
        )
        extended = F.coalesce(F.concat("below.active", "active"), "active").alias(
            "active"
        )
        stacks = join_lookup(stacks, parent_stacks, ["rest"]).select(
            "bound", "depth", extended, "below.rest"
        )
    return stacks.select("bound", "active")


def _tops(prefixes: DataFrame) -> DataFrame:
    """Return each interval ``bound`` with the resulting stack ``depth`` and ``top`` entry.

    An interval start pushes and an end pops, so the depth is a running sum. After a pop, the top is
    the entry that was last pushed at that depth.
    """
    start = F.col("key").cast("binary")
    pushes = prefixes.select(start.alias("bound"), F.lit(1).alias("step"), "value")
    pops = prefixes.select(F.concat(start, F.lit(MAX_KEY_SENTINEL)), F.lit(-1), "value")
    bounds = (
        Series.of(pushes.union(pops), [], ["bound"])
        .looking_back(below=total("step"))
        .rows()
    )
    bounds = bounds.withColumn("depth", F.expr("nvl(below, 0) + step"))
    pushed_entry = F.when(F.col("step") == 1, F.struct("bound", "value"))
    forward_filled = (
        Series.of(bounds, ["depth"], ["bound"])
        .looking_back(top=lookback_max(pushed_entry))
        .rows()
    )
    return forward_filled.select(
        "bound", "depth", F.coalesce(pushed_entry, "top").alias("top")
    )


def _parse_rules(rules: DataFrame) -> DataFrame:
    """Return one row per distinct valid rule, with its reversed ``domain`` and its ``path``."""
    host, path = (
        F.regexp_extract(clean_text("rule"), r"(?s)\A([^/]*)(.*)", group)
        for group in (1, 2)
    )
    parsed = rules.select(
        _ascii_lower(host).alias("host"), path.alias("path"), "verdict"
    )
    valid = parsed.filter((F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK))
    verdict = F.when(F.bool_or(F.col("verdict") == BLOCK), BLOCK).otherwise(ALLOW)
    deduplicated = valid.groupBy(*URL_COLUMNS).agg(verdict.alias("verdict"))
    derived_cols = {
        "domain": _reverse_host(F.col("host")),
        "rule": F.concat(*URL_COLUMNS),
    }
    return snapshot(deduplicated.withColumns(derived_cols).drop("host"))


def _parse_url() -> list[Column]:
    host, path = (
        F.regexp_extract(clean_text("url"), HOST_AND_PATH, group) for group in (1, 2)
    )
    return [_ascii_lower(host).alias("host"), path.alias("path")]


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _reverse_host(host: Column) -> Column:
    """Reverse the order of the host's labels and append a trailing dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))
