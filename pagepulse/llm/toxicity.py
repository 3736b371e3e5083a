"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

Apart from a fixed list of insults, the lexicons are learnt from the labels, which lets the model work in any
language. Training features use out-of-fold lexicons, since target leakage would otherwise make the trees
overfit to them. The smallest fold is held out from tree training for calibration.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepulse.llm.expressions import let, unique_column_name
from pagepulse.llm.toxicity_features import (
    WHOLE_WORD,
    Lexicon,
    dense_features,
    normalized_words,
)
from pagepulse.llm.trees import (
    TRAINING_TASKS,
    BoostedTrees,
    Calibration,
    bounded_sample,
)
from pagepulse.operators.joins import union_by_name
from pagepulse.operators.ranking import least_per_key, top_per_group
from pagepulse.sources.workspace import materialize

SAMPLE_ROWS = 20_000
MAX_LEXICON_TERMS = 2000
THRESHOLD = 0.5
NUM_FOLDS = 5
ROUNDS, DEPTH = 15, 3
# Smaller leaves would overfit to individual mislabelled rows.
MIN_LEAF_ROWS = 8
# Minimum log-likelihood ratios, in nats, for the medium-confidence and high-confidence lexicons.
EVIDENCE_LEVELS = (5.0, 10.0)
# Short stems generalize to inflections missing from the labelled texts, while whole words are precise.
TERM_CHARS = (4, 6, WHOLE_WORD)

# Common insults and derogatory terms in English, German, French and Spanish.
INSULTS = """
asshole bastard bitch clown cretin disgusting dumb dumbass fool freak idiot idiots imbecile jerk loser losers
moron morons pathetic scum scumbag stupid trash vermin worthless
abschaum arschloch dummkopf trottel versager vollidiot
abruti connard crétin imbécile ordure salaud
cabrón estúpido gilipollas idiota imbécil pendejo
""".split()

# Isotonic calibration maps whole intervals to one value. Blending in the raw probability at this weight breaks ties.
_RAW_SHARE = 0.01
# Sentinel fold with no rows: lexicons that hold it out are learnt from the whole sample.
_NO_FOLD = NUM_FOLDS


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier. Scores depend only on the text."""

    lexicons: tuple[Lexicon, ...]
    trees: BoostedTrees
    calibration: Calibration

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS
    ) -> "ToxicityModel":
        """Train on the ``text`` of at most ``sample_rows`` documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

        Null labels are ignored, and duplicate texts count once. Without toxic examples, nothing is classified as toxic.
        """
        sample = materialize(_build_training_sample(documents, labels, sample_rows))
        lexicons_by_fold = _learn_lexicons(sample)
        examples = materialize(
            union_by_name(
                sample.filter(F.col("fold") == fold).select(
                    "fold",
                    "label",
                    dense_features(F.col("text"), lexicons_by_fold[fold]).alias(
                        "features"
                    ),
                )
                for fold in range(NUM_FOLDS)
            ).coalesce(TRAINING_TASKS)
        )
        fold_sizes = dict(examples.groupBy("fold").count().collect())
        is_holdout = F.col("fold") == min(
            range(NUM_FOLDS), key=lambda fold: fold_sizes.get(fold, 0)
        )
        trees = BoostedTrees.fit(
            examples.filter(~is_holdout), ROUNDS, DEPTH, MIN_LEAF_ROWS
        )
        holdout_df = examples.filter(is_holdout).withColumn(
            "probability", trees.probability("features")
        )
        return cls(lexicons_by_fold[_NO_FOLD], trees, Calibration.fit(holdout_df))

    def score(self, documents: DataFrame, output_column: str = "toxicity") -> DataFrame:
        """Add the probability, from 0 to 1, that each row's full ``text`` is toxic.

        Null text is scored as empty text. An existing ``output_column`` is replaced; all other columns pass through.
        """
        raw = F.col(output_column)
        calibrated = (1 - _RAW_SHARE) * self.calibration.apply(raw) + _RAW_SHARE * raw
        return (
            documents.withColumn(
                output_column, dense_features(F.col("text"), self.lexicons)
            )
            .withColumn(output_column, self.trees.probability(output_column))
            .withColumn(output_column, F.least(calibrated, F.lit(1.0)))
        )

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below the threshold, with their columns unchanged."""
        score_column = unique_column_name(documents, "toxicity")
        return (
            self.score(documents, score_column)
            .filter(F.col(score_column) < threshold)
            .drop(score_column)
        )


def _build_training_sample(
    documents: DataFrame, labels: DataFrame, sample_rows: int
) -> DataFrame:
    """Sample ``text``, ``label`` and ``fold``, deduplicated so a frequent text cannot mark all its words as toxic."""
    valid_labels = labels.select(
        "doc_id", F.col("toxic").cast("int").alias("label")
    ).filter(F.col("label").isin(0, 1))
    labelled_df = documents.select("doc_id", "text").join(
        F.broadcast(bounded_sample(valid_labels, sample_rows)), "doc_id"
    )
    hashed_df = labelled_df.withColumn("signature", _min_shingle_hash(F.col("text")))
    fold = F.pmod(F.xxhash64("signature"), F.lit(NUM_FOLDS)).alias("fold")
    deduplicated_df = least_per_key(
        hashed_df, ["signature", "label"], ["doc_id", "text"]
    )
    return deduplicated_df.select("text", "label", fold).coalesce(TRAINING_TASKS)


def _min_shingle_hash(text: Column) -> Column:
    """Return the MinHash of the text's five-word shingles, which near-duplicates usually share."""

    def compute_minhash(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - 4, F.lit(1)))
        return F.array_min(
            F.transform(starts, lambda start: F.xxhash64(F.slice(words, start, 5)))
        )

    return let(F.split(text, " "), compute_minhash)


def _learn_lexicons(sample: DataFrame) -> list[tuple[Lexicon, ...]]:
    """Learn the lexicons for each held-out fold, with at most ``MAX_LEXICON_TERMS`` terms per lexicon."""
    toxic_fraction = sample.agg(
        F.try_divide(F.sum(F.col("label") * F.length("text")), F.sum(F.length("text")))
    ).first()[0]
    term_rows = (
        _find_toxic_terms(sample, toxic_fraction).collect()
        if toxic_fraction and toxic_fraction < 1
        else []
    )

    def build_lexicon(fold: int, chars: int, min_evidence: float) -> Lexicon:
        terms = (
            row.term
            for row in term_rows
            if (row.fold, row.chars) == (fold, chars) and row.evidence >= min_evidence
        )
        return Lexicon(tuple(sorted(terms)), chars)

    configs = [
        (chars, min_evidence)
        for chars in TERM_CHARS
        for min_evidence in EVIDENCE_LEVELS
    ]
    return [
        (Lexicon(tuple(INSULTS)), *(build_lexicon(fold, *config) for config in configs))
        for fold in range(_NO_FOLD + 1)
    ]


def _find_toxic_terms(sample: DataFrame, toxic_fraction: float) -> DataFrame:
    """Return the words and stems that occur mostly in toxic texts outside each ``fold``, with their ``evidence``.

    In each text, a term is counted once per distinct word that starts with it. The evidence is the log-likelihood
    ratio against the null hypothesis that the term occurs in toxic texts in proportion to their share of all text.
    """
    stems = F.transform("words", lambda word: F.left(word, "chars"))
    terms = (
        sample.select(
            "fold",
            "label",
            F.array_distinct(normalized_words(F.col("text"))).alias("words"),
        )
        .withColumn("chars", F.explode(F.lit(list(TERM_CHARS))))
        .select("fold", "label", "chars", F.explode(stems).alias("term"))
    )
    out_of_fold_counts = [
        F.struct(
            F.lit(fold).alias("fold"),
            F.count_if((F.col("fold") != fold) & (F.col("label") == 1)).alias("toxic"),
            F.count_if((F.col("fold") != fold) & (F.col("label") == 0)).alias("clean"),
        )
        for fold in range(_NO_FOLD + 1)
    ]
    term_counts = (
        terms.filter(F.col("term") != "")
        .groupBy("chars", "term")
        .agg(F.array(*out_of_fold_counts).alias("folds"))
    )
    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    evidence = sum(
        F.when(
            observed > 0,
            observed * F.log(observed / ((toxic_count + clean_count) * prior)),
        ).otherwise(0)
        for observed, prior in (
            (toxic_count, toxic_fraction),
            (clean_count, 1 - toxic_fraction),
        )
    )
    significant_terms = (
        term_counts.filter(F.col("folds")[_NO_FOLD].toxic > 1)
        .select("chars", "term", F.inline("folds"))
        .filter(toxic_count > (toxic_count + clean_count) * (1 + toxic_fraction) / 2)
        .withColumn("evidence", evidence)
        .filter(F.col("evidence") >= min(EVIDENCE_LEVELS))
    )
    return top_per_group(
        significant_terms,
        ["fold", "chars"],
        [F.desc("evidence"), "term"],
        MAX_LEXICON_TERMS,
    )
