"""Tables kept as Parquet folders, replaced all-or-nothing through a manifest.

Every write goes to a new folder ``<root>/<table>/v-<version>``. A write becomes
visible only when one row per table is appended to the manifest
``<root>/_manifest``; the newest manifest row of a table names its current
folder. Publishing several tables appends their rows in a single write, so they
change together or not at all. A failed or abandoned write leaves an
unreferenced folder and the previous versions readable.

The root should lie in the cluster-wide folder (see ``recaudo.session``) so that
restarted drivers and replaced executors find the tables again.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType([
    T.StructField("tabla", T.StringType(), False),
    T.StructField("ruta", T.StringType(), False),
    T.StructField("version", T.StringType(), False),
    T.StructField("publicado_en", T.TimestampType(), False),
])


def new_version() -> str:
    """A version label that sorts in publication order."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Named tables below ``root`` with atomic replacement of one or many."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: list[str] = []

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def _manifest(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)
        except Exception as exc:  # no manifest written yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def current(self) -> dict[str, str]:
        """Current folder of every published table (one row per table is collected)."""
        manifest = self._manifest()
        if manifest is None:
            return {}
        latest = manifest.groupBy("tabla").agg(F.max_by("ruta", "version").alias("ruta"))
        return {r["tabla"]: r["ruta"] for r in latest.collect()}

    def exists(self, name: str) -> bool:
        return name in self.current()

    def read(self, name: str) -> DataFrame:
        paths = self.current()
        if name not in paths:
            raise KeyError(f"table {name!r} has not been published in {self.root}")
        return self.spark.read.parquet(paths[name])

    def write_version(self, name: str, df: DataFrame,
                      partition_by: list[str] | None = None) -> str:
        """Write ``df`` to a new, not yet visible folder of table ``name``."""
        path = f"{self.root}/{name}/v-{new_version()}"
        self._written.append(path)
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def publish(self, paths: dict[str, str]) -> None:
        """Make the given folders current, all in one manifest append."""
        version = new_version()
        stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [(name, path, version, stamp) for name, path in paths.items()]
        (self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1)
         .write.mode("append").parquet(self.manifest_path))

    def replace(self, name: str, df: DataFrame) -> str:
        path = self.write_version(name, df)
        self.publish({name: path})
        return path

    def replace_all(self, frames: dict[str, DataFrame]) -> dict[str, str]:
        """Write every table, then publish them together; nothing changes on failure."""
        paths = {name: self.write_version(name, df) for name, df in frames.items()}
        self.publish(paths)
        return paths

    def versions(self, name: str) -> list[str]:
        """The folders of table ``name`` found in storage, whole or partial, visible or not."""
        found = self._files().globStatus(self._path(f"{self.root}/{name}/v-*"))
        return sorted(status.getPath().toString() for status in found or [])

    def clean_up(self) -> list[str]:
        """Delete what this store wrote and no visible table needs: superseded versions and
        those of failed writes. Returns the deleted folders.

        Only folders that this object made itself are deleted, so those of another process
        stay, and so do the manifest and anything else below the root. Call it between loads:
        a version written but not yet published counts as abandoned. Visible tables can be read
        throughout; a DataFrame of an older version can't be read any more.
        """
        visible = [f"{path}/" for path in self.current().values()]
        superseded = [path for path in self._written if not any(used.startswith(f"{path}/") for used in visible)]
        for path in superseded:
            self._files().delete(self._path(path), True)
        self._written = [path for path in self._written if path not in superseded]
        return superseded

    def _path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _files(self):
        return self._path(self.root).getFileSystem(self.spark._jsc.hadoopConfiguration())
