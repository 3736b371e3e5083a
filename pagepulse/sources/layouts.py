"""Partitioning schemes for Parquet tables."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagepulse.functions.columns import ColumnOrName
from pagepulse.functions.times import utc_date
from pagepulse.schemas import INT, STRING, merge_schemas, record
from pagepulse.session import preferred_settings
from pagepulse.sources.files import HadoopPath


@dataclass(frozen=True)
class PartitionLayout(ABC):
    """A partitioning scheme derived from one source column.

    The source column stays in the data files because directory names cannot represent every string:
    an empty string reads back as null, and a long one exceeds the name length limit.
    """

    column: str
    folder_schema: ClassVar[StructType]

    @abstractmethod
    def folder_of(self, value: Column) -> dict[str, Column]:
        """Return the partition column expressions for a source value."""

    def with_folders(self, df: DataFrame) -> DataFrame:
        """Add the partition columns."""
        return df.withColumns(self.folder_of(F.col(self.column)))

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read the table, including its partition columns."""
        return spark.read.schema(merge_schemas(schema, self.folder_schema)).parquet(
            path
        )

    def read_folders(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitions: Iterable[str],
    ) -> DataFrame:
        """Read the given partitions by path. With a partition filter, Spark would first list the whole table."""
        directories = [f"{path}/{partition}" for partition in partitions]
        reader = spark.read.schema(merge_schemas(schema, self.folder_schema)).option(
            "basePath", path
        )
        return reader.parquet(
            *[
                directory
                for directory in directories
                if HadoopPath(spark, directory).exists()
            ]
        )

    def find(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        values: Sequence[str | None],
    ) -> DataFrame:
        """Return the stored rows for a few values of the source column, reading only their partitions."""
        partitions = F.array(
            *[self._folder_name(F.lit(value).cast("string")) for value in values]
        )
        df = self.read_folders(
            spark,
            path,
            schema,
            set(spark.sql("VALUES (1)").select(partitions).first()[0]),
        )
        return df.filter(F.col(self.column).isin(list(values)))

    def beside(self, df: DataFrame, path: str, schema: StructType) -> DataFrame:
        """Read only the partitions that the rows of ``df`` map to."""
        spark = df.sparkSession
        if not HadoopPath(spark, path).has_name_starting(
            f"{self.folder_schema.names[0]}="
        ):
            # No partitions exist, so skip evaluating df. limit(0) lets Spark optimize away joins with the result.
            return self.read_folders(spark, path, schema, []).limit(0)
        partitions = df.agg(
            F.collect_set(self._folder_name(F.col(self.column)))
        ).first()[0]
        return self.read_folders(spark, path, schema, partitions)

    def append(
        self, df: DataFrame, path: str, order: Sequence[ColumnOrName] = ()
    ) -> None:
        """Append the rows as new files, each sorted by ``order``."""
        # Rebalancing writes a small partition as one file and splits a skewed one across tasks.
        partition_columns = self.folder_schema.names
        rebalanced_df = self.with_folders(df).hint("rebalance", *self._spread_by())
        writer = rebalanced_df.sortWithinPartitions(
            *partition_columns, *order
        ).write.partitionBy(*partition_columns)
        with preferred_settings(df.sparkSession, many_folders=bool(self._spread_by())):
            writer.mode("append").parquet(path)

    def insert(self, df: DataFrame, path: str, key_columns: Sequence[str]) -> DataFrame:
        """Idempotently insert rows whose key is not yet in their partition, and return the updated table.

        ``df`` is evaluated twice unless the table is new, so it should be cheap to compute or materialized.
        """
        HadoopPath(df.sparkSession, path).make_folder()
        key_struct = F.struct(*key_columns)
        existing_keys_df = self.beside(df, path, df.schema).select(
            key_struct.alias("_stored")
        )
        self.append(
            df.join(existing_keys_df, key_struct == F.col("_stored"), "left_anti"), path
        )
        return self.read(df.sparkSession, path, df.schema).select(df.columns)

    def files_of(self, stored_df: DataFrame) -> set[str]:
        """Return the input files of ``stored_df``, relative to the table directory."""
        return {
            "/".join(file.split("/")[-self._depth :]) for file in stored_df.inputFiles()
        }

    def file_of_row(self) -> Column:
        """Return a column with each row's source file, relative to the table directory."""
        return F.expr(self._file)

    def lies_in(self, files: Sequence[str]) -> Column:
        """Return a predicate matching rows stored in ``files``. Spark prunes other files without opening them.

        It is built as a SQL string because ``isin`` makes one JVM call per value.
        """
        return (
            F.expr(f"{self._file} IN ({', '.join(map(repr, files))})")
            if files
            else F.lit(False)
        )

    @property
    def _depth(self) -> int:
        return len(self.folder_schema) + 1

    @property
    def _file(self) -> str:
        return f"substring_index(_metadata.file_path, '/', -{self._depth})"

    def _folder_name(self, value: Column) -> Column:
        template = "/".join(f"{name}=%s" for name in self.folder_schema.names)
        return F.format_string(template, *self.folder_of(value).values())

    def _spread_by(self) -> list[str]:
        return self.folder_schema.names


@dataclass(frozen=True)
class HashLayout(PartitionLayout):
    """``bucket=N`` partitions based on the hash of the source column."""

    buckets: int
    folder_schema = record(bucket=INT)

    def folder_of(self, value: Column) -> dict[str, Column]:
        return {"bucket": F.pmod(F.xxhash64(value), F.lit(self.buckets)).cast("int")}

    def _spread_by(self) -> list[str]:
        return ["bucket"] if self.buckets > 1 else []


@dataclass(frozen=True)
class HourLayout(PartitionLayout):
    """``day=yyyy-MM-dd/hour=HH`` partitions for strings that start with a date and an hour.

    All other values go to one fallback partition, so malformed input cannot inflate the partition count.
    """

    folder_schema = record(day=STRING, hour=STRING)

    def folder_of(self, value: Column) -> dict[str, Column]:
        has_date_hour = value.rlike(r"\A\d{4}-\d{2}-\d{2}[- ]\d{2}")
        return {
            "day": F.when(has_date_hour, F.substring(value, 1, 10)).otherwise("other"),
            "hour": F.when(has_date_hour, F.substring(value, 12, 2)).otherwise("other"),
        }


@dataclass(frozen=True)
class DayLayout(PartitionLayout):
    """``day=yyyy-MM-dd`` partitions based on the UTC date of a timestamp."""

    folder_schema = record(day=STRING)

    def folder_of(self, value: Column) -> dict[str, Column]:
        return {"day": utc_date(value).cast("string")}


@dataclass(frozen=True)
class DateLayout(PartitionLayout):
    """``day=yyyy-MM-dd`` partitions for a date, or for a string that is known to start with one."""

    folder_schema = record(day=STRING)

    def folder_of(self, value: Column) -> dict[str, Column]:
        return {"day": F.substring(value.cast("string"), 1, 10)}
