"""Stored tables, replaced whole on each write.

A Warehouse is a folder of tables that one job keeps for itself: Spark's
overwrite commit publishes a table only when every task has finished, so a job
stopped part-way leaves no partial rows behind.

A NamedTable is shared by all jobs under its name in the session's catalog. Each
new version goes to a folder of its own, and the name moves there once it is
complete. Whoever reads an earlier version can so finish reading it; earlier
versions stay until someone deletes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.session import qualified_path, warehouse_dir


class Warehouse:
    """A folder of named tables."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(self, df: DataFrame, name: str) -> str:
        """Replace the table `name` with the rows of df."""
        path = self.path(name)
        df.write.mode("overwrite").parquet(path)
        return path

    def load(self, spark: SparkSession, name: str, schema: StructType | None = None) -> DataFrame:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def exists(self, spark: SparkSession, name: str) -> bool:
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(path)


def quoted(text: str) -> str:
    """A text as an SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class NamedTable:
    """A catalog table made from one export folder.

    The table remembers its export. If the name holds the table of another
    export, this one counts as missing until it is stored, and then takes the
    name over.
    """

    EXPORT, LOAD = "shoplens.export", "shoplens.load"

    def __init__(self, spark: SparkSession, name: str, export: str):
        self.spark, self.name, self.export = spark, name, qualified_path(spark, export)

    def properties(self) -> dict[str, str]:
        if not self.spark.catalog.tableExists(self.name):
            return {}
        return {row.key: row.value for row in self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()}

    def exists(self) -> bool:
        return self.properties().get(self.EXPORT) == self.export

    def load_id(self) -> str:
        """Names the last full load; merging rows into the table doesn't change it."""
        return self.properties()[self.LOAD]

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def _set(self, **values: str) -> None:
        pairs = ", ".join(f"{quoted(getattr(self, key))} = {quoted(value)}" for key, value in values.items())
        self.spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES ({pairs})")

    def replace(self, df: DataFrame, load: str | None = None) -> None:
        """Store df as the new version of the table."""
        path = f"{qualified_path(self.spark, warehouse_dir(self.spark))}/shoplens/tables/{self.name}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        if self.spark.catalog.tableExists(self.name) and self.read().dtypes != df.dtypes:
            self.spark.sql(f"DROP TABLE {self.name}")
        if self.spark.catalog.tableExists(self.name):
            # Between these steps the table belongs to no export.
            self._set(EXPORT="")
            self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION {quoted(path)}")
        else:
            self.spark.catalog.createTable(self.name, path=path, source="parquet", schema=df.schema)
        self._set(LOAD=load or uuid.uuid4().hex, EXPORT=self.export)

    def create_if_missing(self, schema: StructType) -> None:
        if not self.exists():
            self.replace(self.spark.createDataFrame([], schema))

    def merge(self, rows: DataFrame, key: str) -> None:
        """Put rows, one for each key, in the place of stored ones with their keys; null is a key like others."""
        known = self._without(self.read(), rows, key)
        self.replace(known.unionByName(rows.select(*known.columns)), self.load_id())

    def add_absent(self, rows: DataFrame, key: str) -> None:
        """Append the rows whose keys aren't stored yet. Only the stored keys are read, no row is written again."""
        self._without(rows, self.read(), key).select(*self.read().columns).write.insertInto(self.name)
        # Streams write from a session of their own, and this one keeps lists of files.
        self.spark.catalog.refreshTable(self.name)

    @staticmethod
    def _without(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
        keys = other.select(F.col(key).alias("_key"))
        return rows.join(keys, F.col(key).eqNullSafe(F.col("_key")), "left_anti")
