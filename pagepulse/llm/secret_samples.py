"""Synthetic labelled samples for training the secret scanner on an unlabelled corpus.

Positive samples are hash digests in common key encodings. Negative samples are identifiers built from the
corpus vocabulary and from common source code words, so that long words in the corpus's languages are not
misclassified as keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepulse.functions.columns import evaluate_once
from pagepulse.llm.trees import TRAINING_TASKS, bounded_sample

SAMPLE_DOCUMENTS = 500
SAMPLES_PER_DOCUMENT = 8
CODE_WORD_SAMPLES = 2000

# Words that are common in the names of variables, classes, files and URL paths.
CODE_WORDS = """
abstract access account adapter add address application array async attribute author back base block body buffer
build button cache callback change check child class click client column command common component config connection
content context control count create current data default delete description display document download element
empty engine entry error event example exception export factory field file filter find format from function get
group handler header helper http image import index information input instance interface item java job json key
label layout length library line link list load local lock manager map max message method model module name
network next node null number object open option output package page parameter parse path point process project
property provider public query queue read record remove request resource response result return review row search
security select server service session set size source start state storage stream string style support system
table task test text thread time type update user util value version view window with work write year zone
"""


def bootstrap_samples(
    documents: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS
) -> DataFrame:
    """Generate deterministic ``token`` and ``is_random`` rows from at most ``sample_documents`` document ids.

    If there are no usable documents, identifiers are built from ``CODE_WORDS`` only.
    """
    sampled_ids = bounded_sample(documents.select("doc_id"), sample_documents)
    corpus_texts = documents.join(
        F.broadcast(sampled_ids), "doc_id", "left_semi"
    ).select("text", F.lit(SAMPLES_PER_DOCUMENT))
    code_texts = documents.sparkSession.range(1, numPartitions=1).select(
        F.lit(CODE_WORDS), F.lit(CODE_WORD_SAMPLES)
    )
    texts = (
        corpus_texts.union(code_texts).toDF("text", "draws").repartition(TRAINING_TASKS)
    )
    words = F.array_distinct(
        F.regexp_extract_all(
            F.lower("text"), F.lit("(?<![0-9a-z])[a-z]{2,24}(?![0-9a-z])"), 0
        )
    )
    seeded_df = (
        texts.select(
            F.xxhash64("text").alias("seed"),
            "draws",
            evaluate_once(words).alias("words"),
        )
        .filter(F.size("words") > 0)
        .select("seed", "words", F.explode(F.sequence(F.lit(1), "draws")).alias("draw"))
        .select("words", F.xxhash64("seed", "draw").alias("seed"))
    )
    seed = F.col("seed")
    phrase = F.array(
        *[F.col("words")[_hash_mod(F.size("words"), seed, salt)] for salt in range(3)]
    )
    tokens_by_label = F.create_map(
        F.lit(False),
        _generate_identifiers(F.col("phrase"), seed),
        F.lit(True),
        _generate_random_strings(seed),
    )
    return (
        seeded_df.select("seed", evaluate_once(phrase).alias("phrase"))
        .select(F.explode(tokens_by_label).alias("is_random", "tokens"))
        .select(F.explode("tokens").alias("token"), "is_random")
    )


def _hash_mod(modulus: Column, seed: Column, salt: int) -> Column:
    return F.pmod(F.xxhash64(seed, F.lit(salt)), modulus).cast("int")


def _generate_identifiers(words: Column, seed: Column) -> Column:
    """Return the words in each common naming style, plus a repeated character as in separators and placeholders."""
    year = (1990 + _hash_mod(F.lit(40), seed, 3)).cast("string")
    fill_char = F.substring(F.lit("-_/+xX0"), 1 + _hash_mod(F.lit(7), seed, 4), 1)
    return F.array(
        F.array_join(words, ""),
        F.array_join(words, "_"),
        F.upper(F.array_join(words, "_")),
        F.replace(F.initcap(F.array_join(words, " ")), F.lit(" ")),
        F.format_string("%s/%s/%s-%s", words[0], year, words[1], words[2]),
        F.repeat(fill_char, 6),
    )


def _generate_random_strings(seed: Column) -> Column:
    """Encode the seed's digest as hex, standard and URL-safe base64, and lowercase and uppercase alphanumerics."""
    digest = F.sha2(seed.cast("string"), 256)
    base64 = F.rtrim(F.base64(F.unhex(digest)), F.lit("="))
    alphanumeric = F.translate(base64, "+/", "")
    return F.array(
        F.left(digest, F.lit(24)),
        base64,
        F.translate(base64, "+/", "-_"),
        F.lower(alphanumeric),
        F.upper(alphanumeric),
    )
