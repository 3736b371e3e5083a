"""Secret scanning in Spark SQL, using regexes for known formats and character Markov models for the rest.

One model is trained on random strings and one on ordinary identifiers. A long token is flagged as a secret if it
is far more likely under the first. Training counts character bigrams. Scanning is a single column expression, so
it needs no shuffle and is unaffected by other columns or duplicate rows.
"""

import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepulse.llm.expressions import nested_literal, let, prefix_scan, total

# Regexes for known secret formats. In ASSIGNMENT_PATTERN, the secret is capture group 2.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 12
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
HEX_PATTERN = "[0-9a-f]{16,}"
# Candidate tokens for the models: long runs of hex, base32, base64 or URL-safe base64 characters.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
TOKEN_PATTERN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}"

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")
PLACEHOLDER = "[SECRET]"

# Log-likelihood ratios are stored as fixed-point integers (hundredths), so that their sums are exact.
_SCALE = 100
# Weight of the uniform distribution mixed into each model, which limits the influence of a single rare bigram.
_SMOOTHING = 0.02
# Tokens are scored in chunks that overlap by one character, so megabytes of base64 need little memory.
_CHUNK_PATTERN = "(?s)(?=(.{2,1025})).{1,1024}"
_SPANS_TYPE = "array<struct<start:int,kind:int,end:int>>"

LengthFunction = Callable[[Column], Column]


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios of each character transition in random strings versus ordinary identifiers."""

    ratios: tuple[int, ...]
    least_ratio: float = 10.0

    @classmethod
    def fit(cls, samples: DataFrame) -> "RandomnessModel":
        """Train both models on all rows of ``token`` and ``is_random``.

        Rows with a null are ignored, as are characters outside the alphabet. A class without samples is uniform.
        """
        bigrams = let(_encode_symbols(F.col("token")), _bigram_indices)
        counts_df = (
            samples.select("is_random", F.explode(bigrams).alias("pair"))
            .groupBy("is_random", "pair")
            .count()
        )
        counts = Counter(
            {(row.is_random, row.pair): row["count"] for row in counts_df.collect()}
        )
        random_log_probs, identifier_log_probs = (
            _log_probabilities(counts, is_random) for is_random in (True, False)
        )
        return cls(
            tuple(
                round(_SCALE * (log_p - log_q))
                for log_p, log_q in zip(random_log_probs, identifier_log_probs)
            )
        )

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio, in nats, of the random model to the identifier model."""
        ratio_lookup = nested_literal(list(self.ratios), "array<int>")

        def score_chunk(chunk: Column) -> Column:
            return total(
                let(_encode_symbols(chunk), _bigram_indices),
                lambda bigram: ratio_lookup[bigram],
            )

        return (
            total(F.regexp_extract_all(token, F.lit(_CHUNK_PATTERN)), score_chunk)
            / _SCALE
        )

    def is_random(self, token: Column) -> Column:
        return self.log_likelihood_ratio(token) >= self.least_ratio


def _encode_symbols(token: Column) -> Column:
    indices = F.transform(
        F.split(token, ""), lambda char: F.position(char, F.lit(ALPHABET)) - 1
    )
    return F.filter(indices, lambda index: index >= 0)


def _bigram_indices(symbols: Column) -> Column:
    """Return the index of each bigram in the flattened transition matrix."""
    return F.array_compact(
        F.transform(
            symbols, lambda symbol, i: F.get(symbols, i - 1) * len(ALPHABET) + symbol
        )
    )


def _log_probabilities(counts: Counter, is_random: bool) -> list[float]:
    size, log_probs = len(ALPHABET), []
    for first in range(size):
        transition_counts = [
            counts[is_random, first * size + second] + 1 / size
            for second in range(size)
        ]
        row_total = sum(transition_counts)
        log_probs += [
            math.log((1 - _SMOOTHING) * count / row_total + _SMOOTHING / size)
            for count in transition_counts
        ]
    return log_probs


def secret_spans(text: Column, model: RandomnessModel) -> Column:
    """Return all secrets in a text as an array of ``kind``, ``start`` and ``end``, sorted by start, then kind.

    Offsets are zero-based code points, end exclusive. An assignment's span includes the key name. Spans of
    different kinds may overlap, but model spans contained in a regex span are dropped. Null and empty texts have none.
    """
    kind_names = F.array(*map(F.lit, KINDS))
    return F.transform(
        _find_spans(text, model, F.length, with_names=True),
        lambda span: F.struct(
            kind_names[span.kind].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )


def redact_secrets(
    text: Column, model: RandomnessModel, placeholder: str = PLACEHOLDER
) -> Column:
    """Replace each secret, or run of overlapping secrets, with a single placeholder.

    For assignments, only the value is redacted. Null texts and texts without secrets are returned unchanged.
    """

    def replace_spans(spans: Column, content: Column, max_ends: Column) -> Column:
        def get_gap_before(span: Column, i: Column) -> Column:
            start = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            return F.when(
                span.start >= start,
                F.substring(content, start + 1, span.start - start).cast("string"),
            )

        suffix = F.substr(content, F.element_at(max_ends, -1) + 1).cast("string")
        return F.concat_ws(placeholder, F.transform(spans, get_gap_before), suffix)

    def redact(spans: Column) -> Column:
        # Slice bytes: a byte offset is found in constant time, while a code point offset needs a scan from the start.
        bindings = F.struct(
            text.cast("binary").alias("content"),
            prefix_scan(spans.end, F.greatest).alias("reached"),
        )
        redacted = let(
            bindings, lambda bound: replace_spans(spans, bound.content, bound.reached)
        )
        return F.when(F.size(spans) > 0, redacted).otherwise(text)

    return let(_find_spans(text, model, F.octet_length, with_names=False), redact)


def _find_spans(
    text: Column, model: RandomnessModel, length_fn: LengthFunction, with_names: bool
) -> Column:
    def get_assignment_length(match: Column) -> Column:
        value_length = F.length(F.regexp_extract(match, ASSIGNMENT_PATTERN, 2))
        return F.when(
            value_length >= MIN_ASSIGNED_CHARS,
            F.length(match) if with_names else value_length,
        )

    spans = F.concat(
        _find_pattern_spans(
            text, "assign", ASSIGNMENT_PATTERN, get_assignment_length, length_fn
        ),
        _find_pattern_spans(text, "access", ACCESS_KEY_PATTERN, F.length, length_fn),
        _find_pattern_spans(text, "hex", HEX_PATTERN, F.length, length_fn),
        _find_pattern_spans(
            text,
            "random",
            TOKEN_PATTERN,
            lambda token: F.when(model.is_random(token), F.length(token)),
            length_fn,
        ),
    )
    return let(F.sort_array(spans), _drop_covered_tokens)


def _find_pattern_spans(
    text: Column,
    kind: str,
    pattern: str,
    secret_length_fn: LengthFunction,
    length_fn: LengthFunction,
) -> Column:
    """Return a span ending at each leftmost match's end. ``secret_length_fn`` gives its length, or null to skip it.

    Spark does not return the offsets of all matches, so they are cumulative sums of the match and gap lengths.
    """

    def build_span(match: Column, end: Column) -> Column:
        start = end - secret_length_fn(match)
        return F.struct(
            start.alias("start"),
            F.lit(KINDS.index(kind)).alias("kind"),
            end.alias("end"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: length_fn(gap) + length_fn(match)
            )
        )
        spans = F.filter(
            F.zip_with(matches, ends, build_span), lambda span: span.start.isNotNull()
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array().cast(_SPANS_TYPE))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _drop_covered_tokens(spans: Column) -> Column:
    def should_keep(span: Column, prev_max_end: Column) -> Column:
        return (span.kind != KINDS.index("random")) | (
            span.end > F.coalesce(prev_max_end, F.lit(0))
        )

    return let(
        prefix_scan(spans.end, F.greatest),
        lambda max_ends: F.filter(
            spans, lambda span, i: should_keep(span, F.get(max_ends, i - 1))
        ),
    )
