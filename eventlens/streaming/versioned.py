"""Tables kept as one version per micro-batch, for exactly-once upserts.

Without a transactional table format, a ``foreachBatch`` upsert writes the new
state of each table as ``<root>/<table>/v<batch_id>`` and then a marker
``<root>/_committed/<batch_id>``.  A batch reads the newest committed version
older than itself, so when Spark re-runs a batch after a failure it rebuilds
exactly the same version and overwrites the partial one.  Readers only see
committed versions.  The two newest versions written by this process are
kept; older ones it wrote itself are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.session import list_dir, path_exists, remove_own_path, write_marker

KEEP_VERSIONS = 2


class VersionedTables:
    def __init__(self, spark: SparkSession, root: str, keep: int | None = KEEP_VERSIONS):
        """``keep`` newest versions of each table stay; ``None`` keeps all (a log)."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.keep = keep
        self._written: dict[str, list[int]] = {}

    def committed(self) -> list[int]:
        return sorted(int(n) for n in list_dir(self.spark, f"{self.root}/_committed") if n.isdigit())

    def latest(self, below: int | None = None) -> int | None:
        done = [b for b in self.committed() if below is None or b < below]
        return done[-1] if done else None

    def path(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/v{version}"

    def read(self, table: str, version: int | None) -> DataFrame | None:
        if version is None or not path_exists(self.spark, self.path(table, version)):
            return None
        return self.spark.read.parquet(self.path(table, version))

    def write(self, table: str, df: DataFrame, version: int) -> DataFrame:
        """Write (or rewrite) one version of a table and return it read back."""
        df.write.mode("overwrite").parquet(self.path(table, version))
        self._written.setdefault(table, []).append(version)
        return self.spark.read.parquet(self.path(table, version))

    def commit(self, version: int) -> None:
        write_marker(self.spark, f"{self.root}/_committed/{version}", str(version))
        if self.keep is None:
            return
        for table, versions in self._written.items():
            keep = sorted(set(versions))[-self.keep:]
            for v in sorted(set(versions)):
                if v not in keep:
                    remove_own_path(self.spark, self.path(table, v))
            self._written[table] = keep

    def read_latest(self, table: str) -> DataFrame | None:
        return self.read(table, self.latest())

    def read_all(self, table: str) -> DataFrame | None:
        """Every committed version of a table together (for append-only logs)."""
        paths = [self.path(table, v) for v in self.committed() if path_exists(self.spark, self.path(table, v))]
        return self.spark.read.parquet(*paths) if paths else None
