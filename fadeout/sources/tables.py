"""Parquet tables in the session catalog, with idempotent writes."""

import hashlib
import posixpath
import secrets
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, row_number, when
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from fadeout.functions import quoted
from fadeout.session import get_app_setting, settings
from fadeout.sources.folders import SharedPath, VersionedFolder

# Table properties identifying the directory and version that a catalog entry points to.
_FOLDER_PROPERTY = "fadeout.folder"
_VERSION_PROPERTY = "fadeout.version"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class VersionedTable:
    """An external table called ``name``, backed by the current version under ``folder``.

    A missing catalog entry can be rebuilt from the directory alone, so jobs work with or
    without a metastore. Only one job at a time may overwrite a table.

    Old versions stay on disk. If ``spark.fadeout.keepVersions`` is set, a job that repeatedly
    overwrites the table retains only that many of the versions it wrote itself.
    """

    spark: SparkSession
    name: str
    folder: str
    partition_by: tuple[str, ...] = ()
    comment: str = ""
    properties: Mapping[str, str] = field(default_factory=dict)
    _own_versions: list[str] = field(
        default_factory=list, init=False, compare=False, repr=False
    )

    @property
    def location(self) -> str | None:
        """The path of the current version, or None if the table was never written."""
        return self._versions.current()

    def exists(self) -> bool:
        return self.location is not None

    def create(self, schema: StructType, **metadata: str) -> None:
        """Create a new, empty version of the table and store ``metadata`` with it."""
        version_path = self._versions.next()
        SharedPath(self.spark, version_path).mkdir()
        self._switch_to(version_path, _schema_to_ddl(schema), metadata)

    def overwrite(self, rows: DataFrame, **metadata: str) -> DataFrame:
        """Replace all rows and metadata, and return the stored rows. ``rows`` may read this table."""
        version_path = self._versions.next()
        rows.write.partitionBy(*self.partition_by).parquet(version_path)
        # Unpartitioned tables infer their schema from the files, including ML vector attribute names.
        self._switch_to(
            version_path,
            _schema_to_ddl(rows.schema) if self.partition_by else "",
            metadata,
        )
        return self.read()

    def note(self, key: str) -> str | None:
        """Return the current version's metadata value for ``key``, or None if it is not set."""
        file = SharedPath(self.spark, f"{self.location}/_{key}")
        return file.read_text() if file.exists() else None

    def append(self, rows: DataFrame) -> None:
        """Append rows, matching columns by name."""
        self._insert(rows, overwrite=False)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows``. Idempotent."""
        self._insert(rows, overwrite=True)

    def empty_partition(self, value: str | None) -> None:
        """Truncate one partition. The table must have a single partition column."""
        column = self.partition_by[0]
        partition_spec = f"{column} = {'NULL' if value is None else quoted(value)}"
        nulls = ", ".join("NULL" for name in self.read().columns if name != column)
        target = f"{self.name} PARTITION ({partition_spec})"
        self.spark.sql(f"INSERT OVERWRITE {target} SELECT {nulls} LIMIT 0")

    def read(self) -> DataFrame:
        """Read the current version, refreshing the session's cached file listing."""
        self.register()
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def read_partitions(self, values: Collection) -> DataFrame:
        """Read the rows whose first partition column is in ``values``, which may include None.

        Matching partitions are discovered even if they are not yet registered in the catalog.
        """
        requested = {
            _NULL_PARTITION if value is None else str(value) for value in values
        }
        self._discover(requested.__contains__)
        column = col(self.partition_by[0])
        is_requested = column.isin([value for value in values if value is not None])
        return self.read().filter(
            is_requested | column.isNull() if None in values else is_requested
        )

    def undelivered(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` not written by an earlier, possibly partial, attempt at their batch.

        Only their partitions are scanned, and Parquet skips files with other ``delivery`` values.
        """
        partition_batches = (
            rows.select(self.partition_by[0], "delivery").distinct().collect()
        )
        partition_df = self.read_partitions({value for value, _ in partition_batches})
        existing_df = partition_df.filter(
            col("delivery").isin({batch_id for _, batch_id in partition_batches})
        )
        return (
            rows
            if existing_df.isEmpty()
            else rows.exceptAll(existing_df.select(*rows.columns))
        )

    def partition_values(self) -> list[str]:
        """List the first partition column's values found on disk, as strings."""
        prefix = f"{self.partition_by[0]}="
        location = self.location
        names = SharedPath(self.spark, location).names() if location else []
        return [
            unquote(name.removeprefix(prefix))
            for name in names
            if name.startswith(prefix)
        ]

    def discover_partitions(self, bounds: tuple[str, str] | None = None) -> None:
        """Add missing partitions to the catalog, optionally within inclusive string ``bounds``."""
        if bounds is None:
            self.register()
            self.spark.catalog.recoverPartitions(self.name)
        else:
            self._discover(lambda value: bounds[0] <= value <= bounds[1])

    def register(self) -> None:
        """Point the catalog entry at the current version.

        Unless the schema changes, it is altered in place, so readers never find it missing or empty.
        """
        location = self.location
        if location is None:
            raise FileNotFoundError(f"No table has been written under {self.folder}")
        folder, version = posixpath.split(location)
        if not self.spark.catalog.tableExists(self.name):
            self._define(location)
        else:
            properties = dict(
                self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()
            )
            if properties.get(_FOLDER_PROPERTY) != _hash_folder_path(folder):
                raise ValueError(
                    f"The catalog already has a table {self.name} with other files"
                )
            if properties.get(_VERSION_PROPERTY) == version:
                return
            if self._has_columns_of(location):
                self._move_to(location)
            else:
                # The table is external, so this drops the catalog entry but keeps the files.
                self.spark.sql(f"DROP TABLE {self.name}")
                self._define(location)
        # Set the version last, so a registration interrupted by a crash is completed on retry.
        self._alter(f"SET TBLPROPERTIES ('{_VERSION_PROPERTY}' = '{version}')")

    @property
    def _versions(self) -> VersionedFolder:
        return VersionedFolder(self.spark, self.folder)

    def _discover(self, predicate: Callable[[str], bool]) -> None:
        self.register()
        if values := list(filter(predicate, self.partition_values())):
            clauses = (
                f"PARTITION ({self.partition_by[0]} = {quoted(value)})"
                for value in values
            )
            self._alter(f"ADD IF NOT EXISTS {' '.join(clauses)}")

    def _insert(self, rows: DataFrame, overwrite: bool) -> None:
        columns = self.read().columns
        # A micro-batch has its own session, and each session caches the table's file listing.
        rows.sparkSession.catalog.refreshTable(self.name)
        # With the default attempt ID, the commit would also pick up a killed job's completed tasks.
        attempt_conf = {
            "mapreduce.job.application.attempt.id": str(secrets.randbits(31))
        }
        with settings(rows.sparkSession, attempt_conf):
            rows.select(*columns).write.insertInto(self.name, overwrite)
        self.spark.catalog.refreshTable(self.name)

    def _switch_to(
        self, version_path: str, schema_ddl: str, metadata: Mapping[str, str]
    ) -> None:
        for key, value in metadata.items():
            SharedPath(self.spark, f"{version_path}/_{key}").write_text(value)
        self._versions.finish(version_path, schema_ddl)
        self.register()
        self._own_versions.append(version_path)
        if max_versions := get_app_setting(self.spark, "keepVersions"):
            while len(self._own_versions) > max(max_versions, 1):
                SharedPath(self.spark, self._own_versions.pop(0)).remove()

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")

    def _has_columns_of(self, location: str) -> bool:
        schema_ddl = self._versions.note(location)
        new_schema = (
            StructType.fromDDL(schema_ddl)
            if schema_ddl
            else self.spark.read.parquet(location).schema
        )
        expected_fields = sorted(
            new_schema, key=lambda column: column.name in self.partition_by
        )
        return expected_fields == self.spark.table(self.name).schema.fields

    def _move_to(self, location: str) -> None:
        self._alter(f"SET LOCATION {quoted(location)}")
        if not self.partition_by:
            return
        registered_partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        stale_partitions = []
        self.spark.catalog.recoverPartitions(self.name)
        for (name,) in registered_partitions:
            levels = (level.split("=") for level in name.split("/"))
            partition_spec = ", ".join(
                f"{column} = {quoted(unquote(value))}" for column, value in levels
            )
            if (partition_dir := SharedPath(self.spark, location) / name).exists():
                self._alter(
                    f"PARTITION ({partition_spec}) SET LOCATION {quoted(str(partition_dir))}"
                )
            else:
                stale_partitions.append(f"PARTITION ({partition_spec})")
        if stale_partitions:
            self._alter(f"DROP IF EXISTS {', '.join(stale_partitions)}")

    def _define(self, location: str) -> None:
        schema_ddl = self._versions.note(location)
        partition_columns = ", ".join(self.partition_by)
        properties = {
            **self.properties,
            _FOLDER_PROPERTY: _hash_folder_path(posixpath.dirname(location)),
        }
        properties_sql = ", ".join(
            f"{quoted(key)} = {quoted(value)}" for key, value in properties.items()
        )
        clauses = [
            f"CREATE TABLE {self.name}",
            f"({schema_ddl})" if schema_ddl else "",
            "USING parquet OPTIONS (partitionOverwriteMode 'dynamic')",
            f"PARTITIONED BY ({partition_columns})" if partition_columns else "",
            f"LOCATION {quoted(location)}",
            f"COMMENT {quoted(self.comment)}",
            f"TBLPROPERTIES ({properties_sql})",
        ]
        self.spark.sql(" ".join(clauses))
        if self.partition_by:
            self.spark.catalog.recoverPartitions(self.name)


class MicroBatchId(NamedTuple):
    """Identifies a writer's micro-batch. Retries reuse the ID, so they can be detected."""

    writer: str
    batch_id: int

    def __str__(self) -> str:
        return f"{self.writer}.{self.batch_id}"


class AppendLog:
    """An append-only table partitioned by micro-batch, so a retry overwrites its own rows."""

    def __init__(self, table: VersionedTable):
        self.deliveries = replace(table, partition_by=("delivery",))

    def create(self, schema: StructType) -> None:
        """Create the table if it does not exist."""
        if not self.deliveries.exists():
            self.deliveries.create(
                StructType([*schema, StructField("delivery", StringType())])
            )

    def append(self, rows: DataFrame, batch_id: MicroBatchId) -> None:
        self.deliveries.replace_partitions(
            rows.withColumn("delivery", lit(str(batch_id)))
        )

    def read(self, batch_id: MicroBatchId | None = None) -> DataFrame:
        """Read all rows, or only those of ``batch_id`` if given."""
        rows = self.deliveries.read()
        if batch_id is not None:
            rows = rows.filter(col("delivery") == str(batch_id))
        return rows.drop("delivery")


class KeyedTable:
    """A merge-on-read table with one row per key, designed for frequent upserts.

    An upsert writes only the changed rows to a new ``revision`` partition, and reads select
    the latest row per key, so upserts are idempotent. After ``compact_after`` revisions the
    table is compacted to its latest rows, which bounds the cost of a read.
    The view ``<name>_current`` exposes the same rows to SQL readers.
    """

    def __init__(
        self, table: VersionedTable, keys: Sequence[str], compact_after: int = 32
    ):
        self.revisions = replace(table, partition_by=("revision",))
        self.keys = list(keys)
        self.compact_after = compact_after

    def exists(self) -> bool:
        return self.revisions.exists()

    def create(self, schema: StructType) -> None:
        """Create the table if it does not exist."""
        if not self.exists():
            self.revisions.create(
                StructType([*schema, StructField("revision", IntegerType())])
            )
        self._define_view()

    def overwrite(self, rows: DataFrame) -> None:
        """Replace all rows."""
        self.revisions.overwrite(rows.withColumn("revision", lit(0)))
        self._define_view()

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Upsert ``rows``, which must have unique keys, and return them as stored."""
        if self._last_revision() >= self.compact_after:
            self._compact()
        revision = self._last_revision() + 1
        self.revisions.replace_partitions(rows.withColumn("revision", lit(revision)))
        return self._read_revision(revision)

    def read(self) -> DataFrame:
        """Return the latest row for each key, avoiding a shuffle if there is only one revision."""
        revisions = self.revisions.partition_values()
        if len(revisions) == 1:
            return self._read_revision(int(revisions[0]))
        return self.read_changes().drop("change")

    def read_changes(self) -> DataFrame:
        """Like ``read``, plus a ``change`` column: inserted, updated or kept since ``overwrite``."""
        latest_first_window = Window.partitionBy(*self.keys).orderBy(desc("revision"))
        change_type = (
            when(col("revision") == 0, "kept")
            .when(
                F.min("revision").over(Window.partitionBy(*self.keys)) <= 0, "updated"
            )
            .otherwise("inserted")
        )
        return (
            self.revisions.read()
            .withColumns(
                {"change": change_type, "_age": row_number().over(latest_first_window)}
            )
            .filter(col("_age") == 1)
            .drop("revision", "_age")
        )

    def _compact(self) -> None:
        """Compact to one row per key, encoding its ``change`` type in the revision number."""
        revision = expr(
            "CASE change WHEN 'updated' THEN -1 WHEN 'kept' THEN 0 ELSE 1 END"
        )
        latest_df = self.read_changes().withColumn("revision", revision)
        self.revisions.overwrite(latest_df.drop("change"))

    def _define_view(self) -> None:
        self.revisions.register()
        name = self.revisions.name
        keys = ", ".join(self.keys)
        self.revisions.spark.sql(
            f"""CREATE VIEW IF NOT EXISTS {name}_current WITH SCHEMA EVOLUTION AS
            SELECT * EXCEPT (revision, newest)
            FROM (SELECT *, max(revision) OVER (PARTITION BY {keys}) AS newest FROM {name})
            WHERE revision = newest"""
        )

    def _read_revision(self, revision: int) -> DataFrame:
        return (
            self.revisions.read().filter(col("revision") == revision).drop("revision")
        )

    def _last_revision(self) -> int:
        return max([0, *map(int, self.revisions.partition_values())])


def _hash_folder_path(folder: str) -> str:
    """Hash the path, because Spark redacts properties containing words such as "url"."""
    return hashlib.sha256(folder.encode()).hexdigest()


def _schema_to_ddl(schema: StructType) -> str:
    return ", ".join(
        f"`{column.name}` {column.dataType.simpleString()}" for column in schema
    )
