"""Data completeness weights for each day of stored history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.sources.workspace import materialize

# A day with this fraction of the typical daily volume gets weight 0.5. The weight changes steeply around it.
LOW_VOLUME_RATIO = 0.1
STEEPNESS = 4


def compute_completeness_weights(daily_counts: DataFrame) -> DataFrame:
    """Replace each day's ``pages`` count with ``recorded``, a completeness weight strictly between 0 and 1.

    Days before ingestion began contain only a few late-arriving rows and are not representative. The typical volume
    is a median weighted by the logarithm of each day's page count, so that neither one huge day nor many sparse
    days can dominate it.
    """
    daily_counts = materialize(daily_counts)
    median_pages = (
        daily_counts.agg(F.percentile("pages", 0.5, F.length(F.bin("pages")))).first()[
            0
        ]
        or 1
    )
    low_volume_penalty = (LOW_VOLUME_RATIO * median_pages / F.col("pages")) ** STEEPNESS
    return daily_counts.withColumn("recorded", 1 / (1 + low_volume_penalty)).drop(
        "pages"
    )
