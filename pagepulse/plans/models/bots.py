"""Classify bot accounts from behavioural features."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.functions.times import HOUR, period_index
from pagepulse.functions.titles import looks_generated
from pagepulse.sources.datasets import read_table
from pagepulse.sources.workspace import materialize

# Labelled users whose id ends in one of these digits are held out for testing.
TEST_SPLIT_DIGITS = ("0", "5")
REGULARIZATION = 0.01


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))


def build_account_features(pages: DataFrame) -> DataFrame:
    """Build each user's ``label``, ``data_split`` and ``features``. Features exclude the bot flag and user id."""
    hourly_stats = pages.groupBy(
        "user_id", period_index("created_at", HOUR).alias("hour")
    ).agg(
        F.max("is_bot").alias("label"),
        F.count("*").alias("pages"),
        F.count_if(looks_generated("page_title")).alias("generated"),
        F.count_if(F.col("page_title").contains(":")).alias("prefixed"),
        F.count_if(F.col("user_name").rlike(r"(?i:bot)\P{L}*\z|Bot(?!\p{Ll})")).alias(
            "bot_named"
        ),
        # Hash domains into a fixed-size bitmap to approximate the distinct count.
        F.bit_or(_bit_mask(F.pmod(F.hash("domain"), F.lit(64)))).alias("domain_bits"),
    )
    total_pages = F.sum("pages")
    features = {
        "volume": F.log(total_pages),
        "active hours": F.log(F.count("*")),
        "busiest hour": F.log(F.max("pages")),
        "hours of the day covered": F.bit_count(
            F.bit_or(_bit_mask(F.pmod("hour", F.lit(24))))
        ),
        "breadth": F.log(F.bit_count(F.bit_or("domain_bits"))),
        # Add one to the denominator to smooth the ratios of users with only one or two pages.
        "generated titles": F.sum("generated") / (total_pages + 1),
        "prefixed titles": F.sum("prefixed") / (total_pages + 1),
        "named as a bot": F.sum("bot_named") / total_pages,
    }
    users = hourly_stats.groupBy("user_id").agg(
        F.max("label").alias("label"), F.array(*features.values()).alias("features")
    )
    is_held_out = F.right("user_id", F.lit(1)).isin(*TEST_SPLIT_DIGITS)
    split = (
        F.when(F.col("label").isNull(), "unlabelled")
        .when(is_held_out, "test")
        .otherwise("train")
    )
    return users.withColumn("data_split", split)


def score_accounts(pages: DataFrame) -> DataFrame:
    """Predict each user's bot probability with a logistic regression fitted on the training split.

    If that split lacks either class, no model is fitted and every user gets the split's smoothed bot rate.
    """
    accounts = materialize(build_account_features(pages)).withColumn(
        "features", array_to_vector(F.col("features"))
    )
    train = accounts.filter(F.col("data_split") == "train")
    user_count, bot_count = train.agg(F.count("*"), F.count_if("label")).first()
    if 0 < bot_count < user_count:
        examples = train.select(
            "features", F.col("label").cast("double").alias("target")
        )
        model = LogisticRegression(labelCol="target", regParam=REGULARIZATION).fit(
            examples
        )
        scored = model.transform(accounts).withColumn(
            "bot_score", vector_to_array(F.col("probability"))[1]
        )
    else:
        scored = accounts.withColumn(
            "bot_score", F.lit((bot_count + 1) / (user_count + 2))
        )
    return scored.select("user_id", "data_split", "label", "bot_score")


def bot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a bot classifier on account behaviour and score all accounts, flagged or not.

    Accounts with a high ``bot_score`` and a false or null ``label`` should be reviewed. ``test`` users are held
    out for model evaluation.
    """
    return score_accounts(read_table(spark, data_dir, "pages_by_time"))
