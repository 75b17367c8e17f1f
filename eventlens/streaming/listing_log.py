"""What a stream of listings has taken in, as a log with one small table per micro-batch.

An entry of the log is a row of a micro-batch, or an event's latest row and the number of
rows that it stands for. Entries add up: merging them gives the current listings, however
the rows were split into batches. So a batch is only copied, without a shuffle, and nothing
is kept in memory or rewritten. A stream that follows a few columns logs only those.

Compaction merges log files into one table. The record that names this table also lists
the batches it covers and appears in one step, so a reader always finds every batch either
in the table or in its own file. The stream may write on meanwhile.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.snapshots import CURRENT_COLUMNS, latest_rows, merge_listing_snapshots
from eventlens.schema import LISTING_COLUMNS
from eventlens.session import list_dir, publish_file, read_text
from eventlens.streaming.versioned import VersionedTables

LOG = "listing_log"
RECORDS = "_compactions"
# Every log has these: they tell which of an event's rows is the latest.
ORDER_COLUMNS = ["event_key", "scraped_at", "row_id"]


class ListingLog:
    """The log under one folder, with any other tables that a stream writes in the same commits."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        self.tables = VersionedTables(spark, root, keep=None)

    def append(self, batch: DataFrame, batch_id: int, columns: Sequence[str] = LISTING_COLUMNS) -> DataFrame:
        """Write the entries of a micro-batch, with the ``columns`` that the stream needs; they count once it is committed."""
        logged = [c for c in LISTING_COLUMNS if c in ORDER_COLUMNS or c in columns]
        entries = batch.select(*logged, F.lit(1).cast("long").alias("snapshots"))
        return self.tables.write(LOG, entries, batch_id)

    def latest_compaction(self) -> dict:
        """The newest record: its number, the folder of its table, and the batches this covers."""
        numbers = [int(n) for n in list_dir(self.spark, f"{self.root}/{RECORDS}") if n.isdigit()]
        if not numbers:
            return {"number": -1, "table": None, "batches": []}
        return json.loads(read_text(self.spark, f"{self.root}/{RECORDS}/{max(numbers)}"))

    def _entries(self, record: dict, batches: list[int]) -> DataFrame | None:
        paths = [self.tables.path(LOG, b) for b in batches] + ([f"{self.root}/{record['table']}"] if record["table"] else [])
        return self.spark.read.parquet(*paths) if paths else None

    def entries(self) -> DataFrame | None:
        """The compacted table and all committed log files that it doesn't cover; None if there are none."""
        record = self.latest_compaction()
        return self._entries(record, sorted({*self.tables.committed()} - {*record["batches"]}))

    def current_listings(self) -> DataFrame | None:
        """Each event's latest snapshot, with the number of all its rows."""
        entries = self.entries()
        return None if entries is None else merge_listing_snapshots(entries, whole_rows=True)

    def changes(self, incoming: DataFrame, columns: Sequence[str] = CURRENT_COLUMNS, old_columns: Sequence[str] | None = None) -> DataFrame:
        """``new`` and ``old`` rows of the events whose current listing the incoming rows change.

        Called before the batch is committed, so the log still shows the state before it.
        ``columns`` are those wanted of the new rows and, without ``old_columns``, of the old
        ones; only they are read from the log, which has far more rows than a batch.
        """
        new_columns, held_columns = ([*dict.fromkeys([*ORDER_COLUMNS, *names])] for names in (columns, columns if old_columns is None else old_columns))
        new = latest_rows(incoming.select(*new_columns)).select("event_key", F.struct(*new_columns).alias("new"))
        old_row, entries = F.struct(*held_columns), self.entries()
        if entries is None:
            return new.withColumn("old", F.lit(None).cast(incoming.select(old_row.alias("old")).schema["old"].dataType))
        held = latest_rows(entries.select(*held_columns).join(incoming.select("event_key"), "event_key", "left_semi"))
        both = new.join(held.select("event_key", old_row.alias("old")), "event_key", "left")
        return both.where(F.col("old").isNull() | (F.struct("new.scraped_at", "new.row_id") > F.struct("old.scraped_at", "old.row_id")))

    def compact(self) -> bool:
        """Fold all committed log files into one table; False if there was nothing new to fold."""
        record = self.latest_compaction()
        fresh = sorted({*self.tables.committed()} - {*record["batches"]})
        if not fresh:
            return False
        table = f"compacted/{uuid.uuid4().hex}"
        latest_rows(self._entries(record, fresh)).write.parquet(f"{self.root}/{table}")
        text = json.dumps({"number": record["number"] + 1, "table": table, "batches": sorted([*record["batches"], *fresh])})
        return publish_file(self.spark, f"{self.root}/{RECORDS}/{record['number'] + 1}", text)
