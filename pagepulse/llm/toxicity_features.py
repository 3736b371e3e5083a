"""Vectorized extraction of dense text features for toxicity classification.

Word-level properties are computed once per distinct token and then aggregated per text.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from pagepulse.llm.batches import map_slices, lengths_to_offsets

# Words that share a prefix of this length are treated as the same word.
WHOLE_WORD = 40
NEARBY_WORDS = 4

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = """
you your yours yourself yourselves you're u ur du dich dir dein deine euch euer
tu toi te ton ta tes vous votre tú ti tus usted ustedes vosotros
""".split()
# Maps look-alike characters used to evade filters back to the letters they replace.
LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")

_PUNCTUATION = string.punctuation + "¡¿«»“”„‘’…–—"
_OBFUSCATION_PATTERN = "|".join(
    [
        r"\pL[0-9@$!*._]+\pL",
        r"^[0-9]\pL\pL",
        *(3 * letter for letter in string.ascii_lowercase),
    ]
)


@dataclass(frozen=True)
class Lexicon:
    """A list of lowercase words or stems, matched against the first ``chars`` characters of each word."""

    terms: tuple[str, ...]
    chars: int = WHOLE_WORD


class _TokenizedTexts:
    """Dictionary-encoded tokens: ``owner`` holds each token's text index, and ``spellings`` is the vocabulary."""

    def __init__(self, texts: pa.Array):
        token_lists = pc.utf8_split_whitespace(
            pc.utf8_trim_whitespace(texts.fill_null(""))
        )
        encoded = token_lists.flatten().dictionary_encode()
        self.counts = token_lists.value_lengths().to_numpy()
        self.owner = np.repeat(np.arange(len(texts)), self.counts)
        self.spelling = encoded.indices.to_numpy()
        self.spellings = encoded.dictionary
        self.bare = pc.utf8_trim(self.spellings, _PUNCTUATION)
        lowercased = pc.utf8_lower(self.bare)
        self.disguised = pc.match_substring_regex(lowercased, _OBFUSCATION_PATTERN)
        deobfuscated = pa.array(
            map(_deobfuscate, lowercased.filter(self.disguised).to_pylist()),
            lowercased.type,
        )
        self.plain = pc.replace_with_mask(lowercased, self.disguised, deobfuscated)

    def places(self, vocab_mask: pa.Array) -> np.ndarray:
        """Return the positions of the tokens selected by a boolean mask over the vocabulary."""
        return np.flatnonzero(np.asarray(vocab_mask)[self.spelling])

    def count(self, positions: np.ndarray) -> np.ndarray:
        """Count how many of the given token positions fall in each text."""
        return np.bincount(self.owner[positions], minlength=len(self.counts))

    def listed_in(self, lexicon: Lexicon) -> pa.Array:
        prefixes = pc.utf8_slice_codeunits(self.plain, 0, lexicon.chars)
        return pc.is_in(prefixes, pa.array(lexicon.terms, prefixes.type))

    def near(self, positions: np.ndarray, anchors: np.ndarray) -> np.ndarray:
        """Return the ``positions`` within ``NEARBY_WORDS`` tokens of any of ``anchors`` in the same text."""
        padded_positions, padded_anchors = (
            indices + NEARBY_WORDS * self.owner[indices]
            for indices in (positions, anchors)
        )
        start, end = np.searchsorted(
            padded_anchors,
            [padded_positions - NEARBY_WORDS, padded_positions + NEARBY_WORDS + 1],
        )
        return positions[end > start]


def _deobfuscate(word: str) -> str:
    """Decode leetspeak, remove separators and collapse runs of three or more identical characters."""
    return re.sub(
        r"(.)\1{2,}", r"\1", re.sub("[*._]", "", word.translate(LEETSPEAK_TABLE))
    )


def normalized_words(text: Column) -> Column:
    """Tokenize a text and normalize its words for lexicon lookup."""

    def normalize_batch(texts: pa.Array) -> pa.Array:
        tokens = _TokenizedTexts(texts)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(tokens.counts), tokens.plain.take(tokens.spelling)
        )

    return map_slices(text, normalize_batch, "array<string>")


def dense_features(text: Column, lexicons: Sequence[Lexicon]) -> Column:
    """Compute a feature array of doubles over each full text. Null texts are treated as empty.

    The array starts with the match density and match count for each lexicon. Next are the per-word rates of
    matches in any lexicon, second-person pronouns, matches near such a pronoun, all-caps words, punctuated words,
    exclamations, obfuscated words and obfuscated matches. The last feature is the word count.
    """
    return map_slices(
        text,
        lambda texts: _compute_features(_TokenizedTexts(texts), lexicons),
        "array<double>",
    )


def _compute_features(tokens: _TokenizedTexts, lexicons: Sequence[Lexicon]) -> pa.Array:
    columns = []
    in_any_lexicon = np.zeros(len(tokens.spellings), bool)
    for lexicon in lexicons:
        in_lexicon = np.asarray(tokens.listed_in(lexicon))
        match_counts = tokens.count(tokens.places(in_lexicon))
        columns += [match_counts / tokens.counts, match_counts]
        in_any_lexicon |= in_lexicon
    pronoun_positions = tokens.places(tokens.listed_in(Lexicon(tuple(SECOND_PERSON))))
    match_positions = tokens.places(in_any_lexicon)
    feature_positions = [
        match_positions,
        pronoun_positions,
        tokens.near(match_positions, pronoun_positions),
        tokens.places(
            pc.and_(
                pc.utf8_is_upper(tokens.bare),
                pc.greater(pc.utf8_length(tokens.bare), 1),
            )
        ),
        tokens.places(pc.not_equal(tokens.bare, tokens.spellings)),
        tokens.places(pc.ends_with(tokens.spellings, "!")),
        tokens.places(tokens.disguised),
        tokens.places(in_any_lexicon & np.asarray(tokens.disguised)),
    ]
    matrix = np.column_stack(
        [
            *columns,
            *(
                tokens.count(positions) / tokens.counts
                for positions in feature_positions
            ),
            tokens.counts,
        ]
    )
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
    )
