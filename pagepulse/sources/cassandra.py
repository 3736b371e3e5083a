"""A keyed table backend for deployments that serve lookups from Cassandra."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.functions.times import generate_hour_buckets
from pagepulse.sources.keyed_table import TableSpec

CONNECTOR_FORMAT = "org.apache.spark.sql.cassandra"

_CQL_TYPES = {
    "string": "text",
    "timestamp": "timestamp",
    "boolean": "boolean",
    "int": "int",
    "bigint": "bigint",
    "array<string>": "frozen<list<text>>",
}


class CassandraTable:
    """The ``KeyedTable`` read and write interface, implemented with the Spark Cassandra Connector.

    The deployment must provide the connector package and ``spark.cassandra.connection.host``. Each
    batch is deduplicated by key first, since task write order is nondeterministic. Across batches
    the last write wins, so batches must be written in log order, as a streaming query does.
    """

    def __init__(self, spark: SparkSession, keyspace: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self._address = {
            "format": CONNECTOR_FORMAT,
            "keyspace": keyspace,
            "table": spec.name,
        }

    def create(self, buckets: int | None = None) -> "CassandraTable":
        """No-op: the database owner creates the tables using ``build_create_table_cql``."""
        return self

    def upsert(self, df: DataFrame) -> None:
        self.spec.winners(df).select(self.spec.columns.names).write.save(
            mode="append", **self._address
        )

    def leave_receipt(self, batch_name: str) -> None:
        """No-op: a replayed batch overwrites its rows in place, so no commit marker is needed."""

    def has_receipt(self, batch_name: str) -> bool:
        return False

    def read(self) -> DataFrame:
        return self.spark.read.load(**self._address).select(self.spec.columns.names)

    def lookup(self, *values: str | None) -> DataFrame:
        return self.read().filter(F.col(self.spec.key[0]).isin(list(values)))

    def lookup_all(self, lookup_keys: DataFrame) -> DataFrame:
        """Look up keys with a join on the partition key, so the connector reads only the matching partitions."""
        partition_key = self.spec.key[0]
        return (
            lookup_keys.select(partition_key)
            .distinct()
            .join(self.read(), partition_key)
            .select(self.spec.columns.names)
        )

    def lookup_hours(self, first: datetime, last: datetime) -> DataFrame:
        return self.lookup_all(generate_hour_buckets(self.spark, first, last))

    def lookup_values(self) -> DataFrame:
        return self.read().select(self.spec.key[0]).distinct()


def build_create_table_cql(keyspace: str, spec: TableSpec) -> str:
    """Build the CQL ``CREATE TABLE`` statement for a table spec."""
    columns = [
        f"{field.name} {_CQL_TYPES[field.dataType.simpleString()]}"
        for field in spec.columns
    ]
    body = ", ".join([*columns, f"PRIMARY KEY ({', '.join(spec.key)})"])
    order = ", ".join(
        f"{name} {'DESC' if name in spec.descending else 'ASC'}"
        for name in spec.key[1:]
    )
    clustering = f" WITH CLUSTERING ORDER BY ({order})" if order else ""
    return f"CREATE TABLE IF NOT EXISTS {keyspace}.{spec.name} ({body}){clustering};"
