"""Keyed upserts into a stored table: the latest version of each key wins.

Without a table format that supports MERGE, the table is kept as a log of
segments in the warehouse. Merging a batch writes only that batch, reduced
to its latest row per key, as a new segment and marks it committed, so a
merge costs the size of the batch, not of the table. Reading takes the
latest row per key over the newest compacted base and the segments written
after it; ``max_by`` combines map-side, so a key updated in many batches is
reduced in parallel. Every ``compact_every`` segments the current table is
written once as a new base, which bounds the work of a read.

Each segment records the batch id it came from. Merging a batch id that is
already committed changes nothing, so a stopped run resumes at the first
batch without a committed segment, and applying a batch twice is harmless:
ties on the key and order are identical rows, and older rows never win.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.operators.feed_checks import latest_versions
from starmart.sources.warehouse import Warehouse

DEFAULT_COMPACT_EVERY = 8


class VersionedUpsertTable:
    """A table of the latest row per ``key`` (by ``order``), stored as segments and compacted bases."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        key: str = "transaction_id",
        order: str = "loaded_at",
        compact_every: int = DEFAULT_COMPACT_EVERY,
    ):
        self.warehouse = warehouse
        self.run_id = f"upsert-{name}"
        self.schema = schema
        self.key = key
        self.order = order
        self.compact_every = compact_every
        self._log: dict[str, tuple[int, dict]] | None = None

    # --- the log ---------------------------------------------------------------
    def _entries(self) -> dict[str, tuple[int, dict]]:
        if self._log is None:
            self._log = dict(self.warehouse.steps(self.run_id))
        return self._log

    def _record(self, step: str, rows: int, detail: dict) -> None:
        self.warehouse.mark(self.run_id, step, rows, detail)
        self._entries()[step] = (rows, detail)

    def _segments(self) -> list[tuple[int, str]]:
        return sorted((d["seq"], step) for step, (_, d) in self._entries().items() if d.get("kind") == "segment")

    def _bases(self) -> list[tuple[int, str]]:
        return sorted((d["seq"], step) for step, (_, d) in self._entries().items() if d.get("kind") == "base")

    def committed(self) -> dict[int, int]:
        """Committed batches: batch id to the rows its segment holds."""
        return {
            d["batch_id"]: rows for _, (rows, d) in self._entries().items() if d.get("kind") == "segment"
        }

    def merged_until(self) -> int | None:
        """The greatest ``order`` time merged so far, in microseconds since 1970 UTC."""
        times = [d["until"] for _, d in self._entries().values() if d.get("until") is not None]
        return max(times, default=None)

    # --- writing ------------------------------------------------------------------
    def merge(self, batch: DataFrame, batch_id: int) -> int:
        """Merge ``batch`` under ``batch_id``; a committed batch id is left as it is."""
        done = self.committed()
        if batch_id in done:
            return done[batch_id]
        segments = self._segments()
        seq = (segments[-1][0] if segments else 0) + 1
        step = f"segment-{seq:012d}"
        rows = latest_versions(batch.select(*self.schema.fieldNames()), self.key, self.order)
        seen = Observation(f"{self.run_id}-{step}")
        rows = rows.observe(seen, F.max(F.unix_micros(self.order)).alias("until"))
        count = self.warehouse.write_table(rows, self.run_id, step)
        self._record(step, count, {"kind": "segment", "seq": seq, "batch_id": batch_id, "until": seen.get.get("until")})
        bases = self._bases()
        since_base = seq - (bases[-1][0] if bases else 0)
        if since_base >= self.compact_every:
            self.compact()
        return count

    def compact(self) -> int:
        """Write the current table as a base covering every committed segment."""
        segments = self._segments()
        if not segments:
            return 0
        seq = segments[-1][0]
        step = f"base-{seq:012d}"
        if step in self._entries():
            return self._entries()[step][0]
        count = self.warehouse.write_table(self.read(), self.run_id, step)
        self._record(step, count, {"kind": "base", "seq": seq})
        return count

    # --- reading --------------------------------------------------------------------
    def read(self) -> DataFrame:
        """The latest row per key over the newest base and the segments after it."""
        bases = self._bases()
        base_seq = bases[-1][0] if bases else 0
        parts = [bases[-1][1]] if bases else []
        parts += [step for seq, step in self._segments() if seq > base_seq]
        spark = self.warehouse.spark
        if not parts:
            return spark.createDataFrame([], self.schema)
        paths = [self.warehouse.table_path(self.run_id, p) for p in parts]
        rows = spark.read.schema(self.schema).parquet(*paths)
        if len(parts) == 1 and bases and parts[0] == bases[-1][1]:
            return rows
        return latest_versions(rows, self.key, self.order)


def loaded_between(rows: DataFrame, start, end, col: str = "loaded_at") -> DataFrame:
    """Rows with ``start <= col < end``, in microseconds since 1970 UTC; either bound may be None.

    Both bounds are pushed down to the scan.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= F.timestamp_micros(F.lit(start)))
    if end is not None:
        cond = cond & (F.col(col) < F.timestamp_micros(F.lit(end)))
    return rows.where(cond)
