"""Partitioned Parquet tables in the session catalog.

The lake writes through catalog tables so that every written partition is
listed in the catalog, and binds columns **by name** to the table schema
before ``insertInto`` (which itself binds by position).

* ``append`` adds rows to the partitions they carry.
* ``replace_partition`` rewrites one static partition and leaves the others
  untouched (``INSERT OVERWRITE ... PARTITION (p = 'v')``).
* ``register_partitions`` makes folders written by path visible in the
  catalog.

Locations default to a fresh folder under the session's shared checkpoint
directory (``spark.checkpoint.dir``), which a cluster points at shared
storage; pass ``root`` to use a warehouse location instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint directory, as configured by the cluster."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            spark.sparkContext.setCheckpointDir(d)
            d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return d


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared directory for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared directory and read it back.

    It is computed once, and a lost executor costs no more than reading it again.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class Lake:
    """A catalog database whose tables are partitioned Parquet folders."""

    def __init__(self, spark: SparkSession, database: str | None = None, root: str | None = None):
        self.spark = spark
        self.database = database or f"lake_{uuid.uuid4().hex[:10]}"
        self.root = root or fresh_dir(spark, self.database)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}'")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def location(self, table: str) -> str:
        return f"{self.root}/{table}"

    def create(
        self,
        table: str,
        schema: T.StructType,
        partition_by: list[str] | None = None,
        properties: dict[str, str] | None = None,
    ) -> str:
        """Create the table if absent; partition columns go last, as Spark stores them."""
        partition_by = partition_by or []
        ordered = T.StructType(
            [f for f in schema.fields if f.name not in partition_by]
            + [schema[p] for p in partition_by]
        )
        clause = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in partition_by)})" if partition_by else ""
        props = ""
        if properties:
            props = " TBLPROPERTIES (" + ", ".join(f"'{k}' = '{v}'" for k, v in properties.items()) + ")"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({_ddl(ordered)}) USING parquet"
            f"{clause} LOCATION '{self.location(table)}'{props}"
        )
        return self.name(table)

    def property(self, table: str, key: str) -> str | None:
        """A table property set at creation, or None."""
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").collect()
        return next((r.value for r in rows if r.key == key), None)

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def read(self, table: str) -> DataFrame:
        """The table as it is now; writes from other sessions (streams) included."""
        self.spark.catalog.refreshTable(f"{self.database}.{table}")
        return self.spark.table(self.name(table))

    def _by_name(self, table: str, df: DataFrame) -> DataFrame:
        return df.select(*[f"`{c}`" for c in self.read(table).columns])

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows, columns bound by name; new partitions are registered."""
        self._by_name(table, df).write.insertInto(self.name(table))

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Replace the whole content of a small result table."""
        self._by_name(table, df).write.insertInto(self.name(table), overwrite=True)

    def replace_partition(self, table: str, df: DataFrame, column: str, value: str) -> None:
        """Replace one partition with ``df``'s rows; other partitions keep their files."""
        data_columns = [c for c in self.read(table).columns if c != column]
        view = f"_replace_{uuid.uuid4().hex[:12]}"
        df.select(*[f"`{c}`" for c in data_columns]).createOrReplaceTempView(view)
        try:
            cols = ", ".join(f"`{c}`" for c in data_columns)
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {self.name(table)} PARTITION (`{column}` = '{value}') "
                f"SELECT {cols} FROM `{view}`"
            )
        finally:
            self.spark.catalog.dropTempView(view)

    def replace_partitions(self, table: str, df: DataFrame) -> None:
        """Replace exactly the partitions present in ``df`` (dynamic overwrite)."""
        table_df = self.read(table)
        view = f"_replace_{uuid.uuid4().hex[:12]}"
        self._by_name(table, df).createOrReplaceTempView(view)
        previous = self.spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            cols = ", ".join(f"`{c}`" for c in table_df.columns)
            self.spark.sql(f"INSERT OVERWRITE TABLE {self.name(table)} SELECT {cols} FROM `{view}`")
        finally:
            self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
            self.spark.catalog.dropTempView(view)

    def replace_listed(self, table: str, df: DataFrame, column: str, values: list) -> None:
        """Replace the partitions of these values by ``df``'s rows; those that ``df`` lacks lose theirs.

        ``df`` is read more than once, so it should be a written table.
        """
        held = self.read(table).filter(F.col(column).isin(values)).select(column).distinct().collect()
        self.replace_partitions(table, df)
        for value in {r[0] for r in held} - {r[0] for r in df.select(column).distinct().collect()}:
            self.replace_partition(table, df.filter(F.col(column) == value), column, str(value))

    def register_partitions(self, table: str) -> None:
        """List in the catalog every partition folder found under the table."""
        self.spark.catalog.recoverPartitions(f"{self.database}.{table}")

    def partitions(self, table: str) -> DataFrame:
        return self.spark.sql(f"SHOW PARTITIONS {self.name(table)}")
