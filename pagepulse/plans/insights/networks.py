"""Graph analytics on domains linked by shared creators, and creators linked by shared titles."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagepulse.functions.columns import is_non_bot
from pagepulse.operators.communities import find_communities
from pagepulse.operators.components import connected_components
from pagepulse.operators.joins import prepare_skew_join, union_by_name
from pagepulse.operators.overlap import count_shared_owners
from pagepulse.operators.pagerank import pagerank
from pagepulse.plans.insights.creators import USER_TIMELINE_ORDER
from pagepulse.plans.insights.titles import DOMAIN_TITLE_KEY, prefilter_duplicate_titles
from pagepulse.sources.datasets import read_table
from pagepulse.sources.workspace import materialize


def compute_domain_overlap(pages: DataFrame) -> DataFrame:
    """Return domain pairs that share creators, with the shared creator count and Jaccard similarity."""
    counts = materialize(
        count_shared_owners(pages, "user_id", "domain").toDF(
            "domain_a", "domain_b", "shared_creators"
        )
    )
    sizes = counts.filter("domain_a = domain_b").drop("domain_b")
    pairs = (
        counts.filter("domain_a < domain_b")
        .join(sizes.toDF("domain_a", "creators_a"), "domain_a")
        .join(sizes.toDF("domain_b", "creators_b"), "domain_b")
    )
    union_size = F.col("creators_a") + F.col("creators_b") - F.col("shared_creators")
    return pairs.select(
        "domain_a",
        "domain_b",
        "shared_creators",
        (F.col("shared_creators") / union_size).alias("jaccard"),
    )


def find_creator_rings(pages: DataFrame) -> DataFrame:
    """Find connected components of non-bot users, linked by creating the same title on the same domain.

    Each creator of a title is linked only to the one with the smallest user id. This gives the same
    components as linking every pair, with just one edge per row.
    """
    creations = materialize(
        prefilter_duplicate_titles(pages.filter(is_non_bot())).select(
            *DOMAIN_TITLE_KEY, "user_id"
        )
    )
    titles = creations.groupBy(DOMAIN_TITLE_KEY).agg(
        F.min("user_id").alias("hub"), F.max("user_id").alias("last")
    )
    shared_titles = prepare_skew_join(titles.filter("hub != last"))
    members = connected_components(
        creations.join(shared_titles, DOMAIN_TITLE_KEY).select("user_id", "hub")
    )
    members = members.toDF("user_id", "ring_id")
    sizes = members.groupBy("ring_id").agg(F.count("*").alias("ring_size"))
    return members.join(prepare_skew_join(sizes), "ring_id").select(
        "user_id", "ring_id", "ring_size"
    )


def rank_domains(pages: DataFrame) -> DataFrame:
    """Compute PageRank over the graph of domain transitions between each user's consecutive pages."""
    timeline = USER_TIMELINE_ORDER.sliced(pages.dropna(subset="domain"))
    transitions = USER_TIMELINE_ORDER.with_previous(
        timeline, "domain", "source"
    ).withColumnRenamed("domain", "target")
    transitions = materialize(
        transitions.groupBy("source", "target").agg(F.count("*").alias("weight"))
    )
    edges = transitions.filter("source != target")
    scores = pagerank(
        transitions.select(F.col("target").alias("node")).distinct(), edges
    )
    metric_dfs = [
        edges.select(
            F.col("target").alias("domain"), F.col("weight").alias("moves_in")
        ),
        edges.select(
            F.col("source").alias("domain"), F.col("weight").alias("moves_out")
        ),
        scores.withColumnRenamed("node", "domain"),
    ]
    weighted_degrees = [
        F.zeroifnull(F.sum(name)).alias(name) for name in ("moves_in", "moves_out")
    ]
    return (
        union_by_name(metric_dfs)
        .groupBy("domain")
        .agg(*weighted_degrees, F.max("score").alias("score"))
    )


def assign_communities(pages: DataFrame) -> DataFrame:
    """Return one row per domain and per creator, with its community and its share of intra-community pages.

    Each creator adds an edge from their main domain to each of their other domains. The weight grows
    only logarithmically with their page count there, so no single bot dominates the result. Domains
    are clustered by modularity, and each creator is assigned to the community where they have the most
    pages. A page is intra-community if its creator and its domain share a community. Communities
    are named after their largest domain. Pages with a null domain are excluded.
    """
    page_counts = materialize(
        pages.dropna(subset="domain")
        .groupBy("user_id", "domain")
        .agg(F.count("*").alias("pages"))
    )
    secondary_domains = page_counts.withColumn(
        "source", _argmax_in_group("domain", "pages", within="user_id")
    ).filter("source != domain")
    edges = secondary_domains.select(
        "source",
        F.col("domain").alias("target"),
        F.length(F.bin("pages")).alias("weight"),
    )

    domains = (
        page_counts.groupBy("domain")
        .agg(F.sum("pages").alias("pages"))
        .join(find_communities(edges).toDF("domain", "group"), "domain", "left")
        .withColumn("group", F.coalesce("group", "domain"))
    )
    community_name = _argmax_in_group("domain", "pages", within="group")
    assignments = (
        page_counts.join(
            materialize(
                domains.select("domain", community_name.alias("domain_community"))
            ),
            "domain",
        )
        .repartition("user_id")
        .withColumn(
            "pull",
            F.sum("pages").over(Window.partitionBy("user_id", "domain_community")),
        )
        .withColumn(
            "user_community",
            _argmax_in_group("domain_community", "pull", within="user_id"),
        )
    )
    members = F.stack(
        F.lit(2),
        F.lit("domain"),
        "domain",
        "domain_community",
        F.lit("creator"),
        "user_id",
        "user_community",
    ).alias("member_type", "member", "community")
    internal_pages = F.when(
        F.col("domain_community") == F.col("user_community"), F.col("pages")
    ).otherwise(0)
    return (
        assignments.select(members, "pages", internal_pages.alias("pages_inside"))
        .groupBy("community", "member_type", "member")
        .agg(F.sum("pages").alias("pages"), F.sum("pages_inside").alias("pages_inside"))
        .withColumn("inside_share", F.col("pages_inside") / F.col("pages"))
    )


def _argmax_in_group(value_col: str, count_col: str, within: str) -> Column:
    """Return ``value_col`` of the row with the greatest ``count_col``. Expects at most one row per domain in a group."""
    return F.first(value_col).over(
        Window.partitionBy(within).orderBy(F.desc(count_col), value_col)
    )


def domain_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find which domains share creators.

    Returns one row per pair with a common creator. ``jaccard`` makes large and small sites comparable.
    """
    return compute_domain_overlap(read_table(spark, data_dir, "pages_by_time"))


def recreation_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that re-create each other's titles, as candidates for coordinated activity.

    Links are transitive. A ring is identified by its smallest user id.
    """
    return find_creator_rings(read_table(spark, data_dir, "pages_by_time"))


def domain_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank domains by how creators move between them from one page to the next.

    A high ``score`` indicates a hub that attracts creators from other high-scoring sites. Scores sum to 1.
    """
    return rank_domains(read_table(spark, data_dir, "pages_by_time"))


def domain_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster domains and their creators into communities whose activity is mostly internal.

    This shows which sites are run by the same people. Members with a low ``inside_share`` are bridges
    between communities.
    """
    return assign_communities(read_table(spark, data_dir, "pages_by_time"))
