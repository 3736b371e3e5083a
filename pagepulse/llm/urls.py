"""URL filtering in Spark SQL: explicit rules first, with gradient-boosted trees on lexical features as a fallback.

With inline rules, classification is a single projection, so it needs no shuffle and is unaffected by host skew. A
rule table, such as a blocklist of millions of sites, is matched with equi-joins on host suffixes and path prefixes.
"""

import string
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepulse.functions.columns import evaluate_once
from pagepulse.llm.expressions import nested_literal, let, total, unique_column_name
from pagepulse.llm.trees import BoostedTrees, bounded_sample
from pagepulse.operators.joins import broadcast_if_small, prepare_skew_join
from pagepulse.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"
SAMPLE_ROWS = 20_000
MAX_SUFFIXES = 200
THRESHOLD = 0.5
ROUNDS, DEPTH = 12, 4
# Pseudo-count used to smooth each suffix's block rate towards the overall block rate.
PRIOR_URLS = 20

# Hostname keywords that indicate gambling, pharma, adult, advertising, tracking and piracy sites.
BLOCKED_HOST_WORDS = """
bet bets betting casino jackpot lottery poker slots pills viagra cialis adult porn xxx escort
ads adserver spam track tracker warez keygen
""".split()


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains (case-insensitive) and paths starting with ``path``."""

    verdict: str
    host: str
    path: str

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict}.")
        object.__setattr__(self, "host", self.host.encode().lower().decode())


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_parts(url: Column) -> Column:
    """Parse a URL into a struct of ``host`` (ASCII-lowercased), ``path`` and ``query``.

    All fields are empty if the URL is null or has no ``://``.
    """
    host, path, query = (
        F.regexp_extract(
            F.coalesce(url, F.lit("")), r"://([^/?#]*)([^?#]*)\??([^#]*)", group
        )
        for group in (1, 2, 3)
    )
    return F.struct(
        _ascii_lower(host).alias("host"), path.alias("path"), query.alias("query")
    )


def label_by_host_words(
    urls: DataFrame, keywords: Sequence[str] = BLOCKED_HOST_WORDS
) -> DataFrame:
    """Weakly label a crawl that has no reviewed labels: a ``url`` is ``blocked`` if a word in its host is a keyword."""
    host_words = F.split(url_parts(F.col("url")).host, "[^a-z]+")
    return urls.select(
        "url",
        F.arrays_overlap(
            host_words, nested_literal(list(keywords), "array<string>")
        ).alias("blocked"),
    )


@dataclass(frozen=True)
class SuffixStatistics:
    """Total and blocked counts of labelled URLs for the most frequent top-level domains and file extensions."""

    suffixes: tuple[str, ...]
    urls: tuple[int, ...]
    blocked: tuple[int, ...]
    blocked_share: float

    @classmethod
    def count(cls, sample: DataFrame) -> "SuffixStatistics":
        suffixes = let(
            url_parts(F.col("url")), lambda parts: F.array(*_suffixes(parts))
        )
        by_suffix = sample.select("label", F.explode(suffixes).alias("suffix")).groupBy(
            "suffix"
        )
        suffix_counts = by_suffix.agg(
            F.count("*").alias("urls"), F.sum("label")
        ).orderBy(F.desc("urls"), "suffix")
        columns = list(zip(*suffix_counts.take(MAX_SUFFIXES))) or [(), (), ()]
        return cls(*columns, sample.agg(F.avg("label")).first()[0] or 0.0)

    def of(self, suffix: Column) -> Column:
        """Return an array of the suffix's URL count and smoothed block rate."""
        suffix_features = [
            [
                url_count,
                (blocked_count + PRIOR_URLS * self.blocked_share)
                / (url_count + PRIOR_URLS),
            ]
            for url_count, blocked_count in [(0, 0), *zip(self.urls, self.blocked)]
        ]
        index = F.array_position(
            nested_literal(list(self.suffixes), "array<string>"), suffix
        )
        return nested_literal(suffix_features, "array<array<double>>")[
            index.cast("int")
        ]


def _suffixes(parts: Column) -> list[Column]:
    """Return the top-level domain and the file extension, prefixed with a slash to distinguish it from a domain."""
    tld = F.substring_index(parts.host, ".", -1)
    return [
        tld,
        F.concat(
            F.lit("/"),
            F.lower(F.regexp_extract(parts.path, r"\.([A-Za-z0-9]{1,5})$", 1)),
        ),
    ]


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy of a text in bits, using the run lengths of its sorted characters."""

    def find_run_ends(sorted_chars: Column) -> Column:
        run_ends = F.transform(
            sorted_chars,
            lambda char, i: F.when(~char.eqNullSafe(F.get(sorted_chars, i + 1)), i + 1),
        )
        return F.array_compact(run_ends)

    def compute_entropy(run_ends: Column) -> Column:
        length = F.element_at(run_ends, -1)
        probabilities = F.transform(
            run_ends,
            lambda end, i: (end - F.coalesce(F.get(run_ends, i - 1), F.lit(0)))
            / length,
        )
        return total(probabilities, lambda p: -p * F.log2(p), "double")

    return let(let(F.sort_array(F.split(text, "")), find_run_ends), compute_entropy)


def lexical_features(url: Column, statistics: SuffixStatistics) -> Column:
    """Compute a feature array of doubles for each URL. Null URLs are treated as empty.

    The array starts with the length, digit ratio and entropy of the URL and of its host. Next are the path and
    query lengths, the host and path depths, the counts of host hyphens, query parameters and percent escapes, and
    the statistics for the top-level domain and the file extension.
    """

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def build_char_features(text: Column) -> list[Column]:
        return [
            F.length(text),
            count_matches(text, "[0-9]") / F.greatest(F.length(text), F.lit(1)),
            _entropy(text),
        ]

    def build_features(parts: Column) -> Column:
        full_url = F.coalesce(url, F.lit(""))
        lengths = [F.length(parts.path), F.length(parts.query)]
        depths = [
            count_matches(parts.host, "[^.]+"),
            count_matches(parts.path, "[^/]+"),
        ]
        pattern_counts = [
            count_matches(parts.host, "-"),
            count_matches(parts.query, "[^&;]+"),
            count_matches(full_url, "%"),
        ]
        base_features = F.array(
            *build_char_features(full_url),
            *build_char_features(parts.host),
            *lengths,
            *depths,
            *pattern_counts,
        )
        return F.concat(base_features, *map(statistics.of, _suffixes(parts)))

    return let(url_parts(url), build_features)


@dataclass(frozen=True)
class UrlModel:
    """A tree ensemble that predicts a URL's block probability from lexical features alone."""

    statistics: SuffixStatistics
    trees: BoostedTrees

    @classmethod
    def fit(
        cls, labelled_urls: DataFrame, sample_rows: int = SAMPLE_ROWS
    ) -> "UrlModel":
        """Fit on at most ``sample_rows`` distinct rows of ``url`` and ``blocked``.

        Rows with a null in either column are ignored. Without blocked examples, the model allows every URL.
        """
        valid_df = labelled_urls.select(
            "url", F.col("blocked").cast("int").alias("label")
        ).dropna()
        sample = materialize(bounded_sample(valid_df, sample_rows))
        statistics = SuffixStatistics.count(sample)
        examples = sample.select(
            "label", lexical_features(F.col("url"), statistics).alias("features")
        )
        return cls(statistics, BoostedTrees.fit(examples, ROUNDS, DEPTH))


def classify_urls(
    df: DataFrame,
    rules: Sequence[Rule] | DataFrame,
    model: UrlModel,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Classify each row's ``url``, adding ``host``, ``path``, ``rule``, ``block_score`` and ``verdict``.

    The longest matching rule takes precedence. Ties go to block rules, then to the rule with the longer host.
    If no rule matches, ``rule`` is null and the URL is blocked when its score is at least ``threshold``. Null and
    malformed URLs get an empty host and path and fall back to the model. Existing columns with these five names are
    overwritten, and all others pass through. Duplicate rows are preserved, and empty input yields empty output.

    A sequence of rules is scanned in full for each URL, which suits up to a few hundred rules. Pass larger rule sets
    as a DataFrame of ``verdict``, ``host`` and ``path``. In that form, a null path matches every path, and rows with
    a missing host or an unknown verdict are ignored.
    """
    parts = url_parts(F.col("url"))
    features_col = unique_column_name(df, "features")
    parsed_df = df.drop("rule").withColumns({"host": parts.host, "path": parts.path})
    if isinstance(rules, DataFrame):
        with_rule = _join_matching_rule(parsed_df, rules)
    else:
        with_rule = parsed_df.withColumn(
            "rule", _match_rule(F.col("host"), F.col("path"), rules)
        )
    rule = F.col("rule")
    model_verdict = F.when(F.col("block_score") >= threshold, BLOCK).otherwise(ALLOW)
    return (
        with_rule.withColumn(
            features_col,
            evaluate_once(lexical_features(F.col("url"), model.statistics)),
        )
        .withColumn("block_score", model.trees.probability(features_col))
        .withColumns(
            {
                "rule": F.concat(rule.host, rule.path),
                "verdict": F.coalesce(rule.verdict, model_verdict),
            }
        )
        .drop(features_col)
    )


def _match_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    def matches_url(rule: Column) -> Column:
        return path.startswith(rule.path) & (
            (host == rule.host) | host.endswith(F.concat(F.lit("."), rule.host))
        )

    sorted_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            rule.verdict != BLOCK,
            -len(rule.host),
        ),
    )
    rule_array = nested_literal(
        [asdict(rule) for rule in sorted_rules],
        "array<struct<verdict:string,host:string,path:string>>",
    )
    return F.get(F.filter(rule_array, matches_url), 0)


def _join_matching_rule(parsed_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the highest-priority matching ``rule`` for each ``host`` and ``path`` from a rule table of any size.

    Each path is truncated once per distinct prefix length among its host's rules and joined on that prefix,
    which avoids pairing it with every rule for the host.
    """
    normalized_rules = materialize(
        rules.filter(F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != ""))
        .groupBy(
            _ascii_lower(F.col("host")).alias("suffix"),
            F.coalesce("path", F.lit("")).alias("prefix"),
        )
        .agg(F.bool_or(F.col("verdict") == BLOCK).alias("blocks"))
    )
    rule_count, max_depth = normalized_rules.agg(
        F.count("*"), F.max(_depth("suffix"))
    ).first()
    prefix_lengths = normalized_rules.select(
        "suffix", F.length("prefix").alias("chars")
    ).distinct()
    ranked_rule = F.struct(
        (F.length("suffix") + F.col("chars")).alias("length"),
        "blocks",
        "depth",
        F.when(F.col("blocks"), BLOCK).otherwise(ALLOW).alias("verdict"),
        F.col("suffix").alias("host"),
        F.col("prefix").alias("path"),
    )
    join_key = F.struct("host", "path")
    key_col = unique_column_name(parsed_df, "place")
    best_matches = (
        parsed_df.select("host", "path")
        .withColumn(
            "depth",
            F.explode(
                F.sequence(F.lit(1), F.least(_depth("host"), F.lit(max_depth or 1)))
            ),
        )
        .withColumn("suffix", F.expr("substring_index(host, '.', -depth)"))
        .join(broadcast_if_small(prefix_lengths, rule_count), "suffix")
        .filter(F.length("path") >= F.col("chars"))
        .withColumn("prefix", F.left("path", "chars"))
        .join(broadcast_if_small(normalized_rules, rule_count), ["suffix", "prefix"])
        .groupBy(join_key.alias(key_col))
        .agg(F.max(ranked_rule).alias("rule"))
    )
    return parsed_df.join(
        prepare_skew_join(best_matches), join_key == F.col(key_col), "left"
    ).drop(key_col)


def _depth(host_col: str) -> Column:
    return F.regexp_count(host_col, F.lit(r"\.")) + 1
