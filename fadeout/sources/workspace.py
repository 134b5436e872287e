"""The shared root directory for a deployment's tables, checkpoints and models."""

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from fadeout.session import get_shared_dir
from fadeout.sources.folders import SharedPath, VersionedFolder
from fadeout.sources.tables import VersionedTable


@dataclass(frozen=True)
class Workspace:
    """A deployment's storage root. ``prefix``, e.g. ``"db."``, is prepended to catalog table names."""

    spark: SparkSession
    folder: str
    prefix: str = ""

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """A new, empty workspace for one run, under the cluster's ``spark.checkpoint.dir``."""
        run_id = f"fadeout_{uuid.uuid4().hex[:12]}"
        return cls(spark, f"{get_shared_dir(spark)}/{run_id}", f"{run_id}_")

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}"

    def checkpoint(self, name: str) -> str:
        return self.path(f"checkpoints/{name}")

    def table(self, name: str, *partition_by: str) -> VersionedTable:
        return VersionedTable(
            self.spark, self.prefix + name, self.path(f"tables/{name}"), partition_by
        )

    def retired_folders(self) -> list[str]:
        """List all superseded table versions. They can be deleted once no running job reads them."""
        tables_dir = SharedPath(self.spark, self.path("tables"))
        table_versions = [
            VersionedFolder(self.spark, str(tables_dir / name))
            for name in sorted(tables_dir.names())
        ]
        return [folder for versions in table_versions for folder in versions.retired()]
