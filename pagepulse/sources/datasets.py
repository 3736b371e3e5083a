"""Input tables in a data directory, each stored as a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from pagepulse import schemas

_WRITTEN_AT = schemas.record(written_at=schemas.TIMESTAMP)

TABLE_SCHEMAS = {
    "feed_messages": schemas.FEED_MESSAGE,
    "input_log": schemas.LOG_RECORD,
    "processed_log": schemas.LOG_RECORD,
    "pages_by_time": schemas.merge_schemas(schemas.BUCKETED_PAGE, _WRITTEN_AT),
    "pages_by_id": schemas.merge_schemas(schemas.PAGE, _WRITTEN_AT),
    "api_requests": schemas.API_REQUEST,
    "report_runs": schemas.REPORT_RUN,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
