"""Jobs that apply each operator to a full table in a data directory. Each takes ``(spark, data_dir)``.

For operators with large outputs, the job reports counts and digests that can be used to compare runs.
"""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.llm import pii, secret_scan, simhash, topk, toxicity, urls
from pagepulse.llm.bpe import BytePairCodec, read_ranks
from pagepulse.llm.chat import format_conversations
from pagepulse.llm.decontamination import find_contamination
from pagepulse.llm.secret_samples import bootstrap_samples
from pagepulse.llm.sharding import assign_shards
from pagepulse.sources.datasets import table_path
from pagepulse.sources.workspace import materialize

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_CONF = "spark.pagepulse.pseudonym.secret"
DEMO_KEY = "a public key for trial runs only"
URL_RULES = (
    urls.Rule(urls.ALLOW, "org", "/"),
    urls.Rule(urls.BLOCK, "example.org", "/es/"),
    urls.Rule(urls.BLOCK, "example.org", "/en/1"),
    urls.Rule(urls.ALLOW, "com", "/fr/"),
    urls.Rule(urls.BLOCK, "com", "/de/"),
)

log = logging.getLogger(__name__)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of ``documents``, ``labels``, ``benchmark``, ``pages``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with a loss mask selecting the assistant's messages."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def load_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the multilingual BPE codec from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return BytePairCodec(
        read_ranks(
            os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
        )
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token IDs and decoded text."""
    codec = load_codec(tokenizer_dir)
    documents = read_corpus_table(spark, data_dir, "documents")
    tokenized = documents.select(
        "doc_id", codec.round_trip(F.col("text")).alias("coded")
    ).select("doc_id", "coded.*")
    return tokenized.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets detected in each document, with counts and a digest of the pattern-based findings."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = secret_scan.RandomnessModel.fit(bootstrap_samples(documents))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return documents.select(
        "doc_id", secret_scan.secret_spans(F.col("text"), model).alias("found")
    ).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERN_KINDS
        ],
        F.sha2(serialize_spans(filter_spans(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("found")).alias("spans"),
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Quantize embeddings in steps of 1/256 and find the top ``k`` matches for each ID divisible by ``query_every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", topk.quantize(F.col("embedding"), 256).alias("vector")
    )
    return topk.top_k(vectors.filter(F.col("vec_id") % query_every == 0), vectors, k)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fit_toxicity(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the labelled documents in ``data_dir``, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.ToxicityModel.fit(
        read_corpus_table(spark, data_dir, "documents"), labels
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those in the holdout set."""
    scored = fit_toxicity(spark, data_dir).score(
        read_corpus_table(spark, data_dir, "documents"), "score"
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with keyed pseudonyms and report their spans."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, DEMO_KEY)
    if key == DEMO_KEY:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms.", PSEUDONYM_KEY_CONF
        )
    documents = read_corpus_table(spark, data_dir, "documents")
    pseudonymized = documents.select(
        "doc_id", pii.pseudonymize(F.col("text"), key.encode()).alias("changed")
    )
    return pseudonymized.select(
        "doc_id", F.size("changed.spans").cast("long").alias("n_pii"), "changed.*"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a tree model trained on host keyword labels."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    classified = urls.classify_urls(
        pages, URL_RULES, urls.UrlModel.fit(urls.label_by_host_words(pages))
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List contaminated documents with the matching benchmark item and the position of the match."""
    return find_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign documents to size-balanced shards (text bytes plus 8 per ID), keeping duplicate texts adjacent."""
    text = F.coalesce("text", F.lit(""))
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 8).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    assigned = assign_shards(
        materialize(records), shards, "doc_id", "size", "text_hash"
    )
    size_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )
