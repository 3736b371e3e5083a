"""Discover the title patterns of mass-created pages using log template mining (Vaarandi, 2003).

A title's shape replaces each word with ``{word}`` and each number with ``{number}``, preserving the
namespace and punctuation. A word that appears at the same position in a large share of a shape's pages
is fixed text rather than a variable, so ``File:{word}_{word}_{number}.{word}`` becomes
``File:{word}_scan_{number}.png``. Every step is a count or an equi-join; titles are never compared pairwise.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.functions.columns import evaluate_once
from pagepulse.functions.titles import MAIN_NAMESPACE, title_namespace
from pagepulse.operators.joins import prepare_skew_join
from pagepulse.sources.datasets import read_table
from pagepulse.sources.store import PAGES_BY_TIME
from pagepulse.sources.workspace import materialize

WORD_PATTERN = r"[\p{L}\p{M}]+"
NUMBER_PATTERN = r"\p{Nd}+"

# Minimum relative frequency at a position for a word to be fixed, so a position has at most five fixed words.
FIXED_WORD_THRESHOLD = 0.2
MIN_PAGES = 10
# Minimum average pages per creator for a template. This separates scripted patterns from incidental ones.
MIN_PAGES_PER_CREATOR = 3

PAGE_COLUMNS = (*PAGES_BY_TIME.key, "domain", "page_title")
SHAPE_KEY = ["prefix", "shape"]


def _title_body() -> Column:
    return F.substr("page_title", F.length("prefix") + 1)


def _title_words() -> Column:
    return F.regexp_extract_all(_title_body(), F.lit(WORD_PATTERN), 0)


def _with_title_shape(pages: DataFrame) -> DataFrame:
    """Add the namespace ``prefix`` and the title body's ``shape``, with ``w`` for words and ``0`` for numbers."""
    namespace = title_namespace("page_title")
    prefix = F.when(
        namespace != MAIN_NAMESPACE, F.concat(namespace, F.lit(":"))
    ).otherwise("")
    shape = F.regexp_replace(
        F.regexp_replace(_title_body(), WORD_PATTERN, "w"), NUMBER_PATTERN, "0"
    )
    return pages.withColumn("prefix", prefix).withColumn("shape", evaluate_once(shape))


def _find_fixed_words(title_shapes: DataFrame, least_pages: int) -> DataFrame:
    """Return the array of fixed (position, word) pairs for each shape that has any."""
    words = title_shapes.select(
        *SHAPE_KEY, F.posexplode(_title_words()).alias("position", "word")
    )
    counts = words.groupBy(*SHAPE_KEY, "position", "word").count()
    totals = counts.groupBy(*SHAPE_KEY, "position").agg(F.sum("count").alias("total"))
    candidates = counts.filter(F.col("count") >= least_pages).join(
        prepare_skew_join(totals), [*SHAPE_KEY, "position"]
    )
    fixed_words = candidates.filter(
        F.col("count") >= FIXED_WORD_THRESHOLD * F.col("total")
    )
    return fixed_words.groupBy(SHAPE_KEY).agg(
        F.collect_list(F.struct("position", "word")).alias("fixed")
    )


def _word_or_placeholder(word: Column, position: Column) -> Column:
    is_fixed = F.array_contains(
        "fixed", F.struct(position.alias("position"), word.alias("word"))
    )
    return F.when(is_fixed, word).otherwise("{word}")


def assign_patterns(pages: DataFrame, least_pages: int = MIN_PAGES) -> DataFrame:
    """Assign each page a ``pattern``. ``has_structure`` is true if its body is more than a run of word placeholders."""
    title_shapes = _with_title_shape(pages)
    joined = title_shapes.join(
        materialize(_find_fixed_words(title_shapes, least_pages)), SHAPE_KEY, "left"
    )
    partial_pattern = F.replace("shape", F.lit("0"), F.lit("{number}"))
    generic_pattern = F.replace(partial_pattern, F.lit("w"), F.lit("{word}"))
    parts = F.zip_with(
        F.split(partial_pattern, "w"),
        F.transform(_title_words(), _word_or_placeholder),
        lambda sep, token: F.concat_ws("", sep, token),
    )
    body = F.when(F.col("fixed").isNull(), generic_pattern).otherwise(
        F.array_join(parts, "")
    )
    return joined.withColumn("body", body).select(
        *PAGE_COLUMNS,
        "is_bot",
        F.concat("prefix", "body").alias("pattern"),
        (
            (F.col("body") != generic_pattern) | (F.btrim("shape", F.lit("w_ ")) != "")
        ).alias("has_structure"),
    )


def summarize_patterns(
    page_patterns: DataFrame, least_pages: int = MIN_PAGES
) -> DataFrame:
    """Return one row per pattern with its page count, creator count, bot share and ``is_template`` flag."""
    pattern_stats = (
        page_patterns.dropna(subset="pattern")
        .groupBy("pattern")
        .agg(
            F.count("*").alias("pattern_pages"),
            F.count_distinct("user_id").alias("pattern_creators"),
            F.try_divide(F.count_if("is_bot"), F.count("is_bot")).alias(
                "pattern_bot_share"
            ),
            F.max("has_structure").alias("has_structure"),
        )
    )
    is_mass_created = F.col("pattern_pages") >= F.greatest(
        F.lit(least_pages), MIN_PAGES_PER_CREATOR * F.col("pattern_creators")
    )
    return pattern_stats.withColumn(
        "is_template", F.col("has_structure") & is_mass_created
    ).drop("has_structure")


def discover_templates(pages: DataFrame, least_pages: int = MIN_PAGES) -> DataFrame:
    """Return every page with its pattern and that pattern's statistics. Pages without a title have a null pattern."""
    page_patterns = materialize(assign_patterns(pages, least_pages))
    pattern_stats = materialize(summarize_patterns(page_patterns, least_pages))
    enriched = page_patterns.join(pattern_stats, "pattern", "left").fillna(
        False, "is_template"
    )
    return enriched.select(*PAGE_COLUMNS, *pattern_stats.columns)


def title_templates(
    spark: SparkSession, data_dir: str, least_pages: int = MIN_PAGES
) -> DataFrame:
    """Discover the title patterns of mass-created pages and assign each page to its pattern.

    Pages with ``is_template`` set were created by a script and can be reviewed or reverted in bulk.
    """
    return discover_templates(read_table(spark, data_dir, "pages_by_time"), least_pages)
