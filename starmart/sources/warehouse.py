"""The model warehouse: versioned Parquet tables with atomic publication.

A table is a folder with one part per run, ``tables/<table>/run=<run_id>/``.
Each build writes parts of its own and records each finished one with a small
marker written after it (``runs/<run_id>/_done/<table>``). A table of a run is
its own part, or the parts its marker lists: a run that only adds deliveries
shares all earlier parts. A run becomes visible to readers only when
its ``published`` marker is written, after every table. Readers therefore
never see tables of two runs mixed, a stopped build can resume from its
markers, and a rebuild replaces the previous model by superseding it.
Each publication and validation also notes the parts that readers should now
see in ``current/``; SQL names look there whenever they are queried.

By default the warehouse lives in the shared folder the session names in
``spark.checkpoint.dir``, under one sub-folder per feed location; set
``spark.starmart.warehouse`` to put it elsewhere.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart import schemas
from starmart.model import StarModel

WAREHOUSE_CONF = "spark.starmart.warehouse"
FORMAT_VERSION = 5
PUBLISHED = "published"
SORTED_PAGE_ROWS = 2_000
EXCEPTIONS = "dq_exceptions"
VALIDATION = "dq_exceptions-"  # followed by an id that sorts by the time the validation finished
NAMED = {**schemas.MODEL_TABLES, EXCEPTIONS: schemas.DQ_EXCEPTIONS}  # the tables that SQL names can show

MARKER_SCHEMA = (
    "run_id string, step string, location string, row_count bigint, detail string, written_at timestamp"
)


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or spark.starmart.warehouse) "
            "to a location every executor can reach"
        )
    return folder.rstrip("/")


def warehouse_for(spark: SparkSession, location: str) -> Warehouse:
    """The warehouse that holds models built from the feed at ``location``."""
    root = spark.conf.get(WAREHOUSE_CONF, None) or f"{shared_folder(spark)}/starmart-warehouse"
    digest = hashlib.sha1(location.rstrip("/").encode()).hexdigest()[:16]
    return Warehouse(spark, f"{root.rstrip('/')}/v{FORMAT_VERSION}/{digest}", location)


def new_run_id() -> str:
    """A run id that sorts by start time."""
    now = dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class Warehouse:
    """Versioned tables of one feed location under ``root``."""

    def __init__(self, spark: SparkSession, root: str, location: str = ""):
        self.spark = spark
        self.root = root
        self.location = location

    # --- paths -------------------------------------------------------------
    def table_path(self, run_id: str, name: str) -> str:
        return f"{self.root}/tables/{name}/run={run_id}"

    def _marker_path(self, run_id: str, step: str) -> str:
        return f"{self.root}/runs/{run_id}/_done/{step}"

    # --- writing -------------------------------------------------------------
    def write_table(
        self,
        df: DataFrame,
        run_id: str,
        name: str,
        sort_within: Sequence[str] = (),
    ) -> int:
        """Write ``df`` as table ``name`` of the run and return its row count."""
        return self.write_measured(df, run_id, name, sort_within)["rows"]

    def write_measured(
        self, df: DataFrame, run_id: str, name: str, sort_within: Sequence[str] = (), **measures: Column
    ) -> dict:
        """Write ``df`` as table ``name`` of the run, replacing any partial earlier attempt.

        ``rows`` and the given aggregates are taken while writing, so they cost
        no extra pass. ``sort_within`` orders rows inside each file (no shuffle)
        so Parquet min/max statistics let later filters skip row groups and pages.
        """
        obs = Observation(f"{name}-{uuid.uuid4().hex[:8]}")
        df = df.observe(obs, F.count(F.lit(1)).alias("rows"), *[m.alias(n) for n, m in measures.items()])
        writer = df.write
        if sort_within:
            writer = df.sortWithinPartitions(*sort_within).write.option("parquet.page.row.count.limit", SORTED_PAGE_ROWS)
        writer.mode("overwrite").parquet(self.table_path(run_id, name))
        return {"rows": 0, **obs.get}

    def mark(self, run_id: str, step: str, row_count: int, detail: dict | None = None) -> None:
        """Record that ``step`` of the run finished; written after the step's table."""
        written_at = dt.datetime.now(dt.timezone.utc)
        marker = self.spark.range(1).select(
            F.lit(run_id).alias("run_id"),
            F.lit(step).alias("step"),
            F.lit(self.location).alias("location"),
            F.lit(int(row_count)).cast("bigint").alias("row_count"),
            F.lit(json.dumps(detail or {})).alias("detail"),
            F.lit(written_at).cast("timestamp").alias("written_at"),
        )
        marker.write.mode("overwrite").json(self._marker_path(run_id, step))

    # --- reading -------------------------------------------------------------
    def _markers(self, pattern: str) -> list:
        try:
            return self.spark.read.schema(MARKER_SCHEMA).json(pattern).collect()
        except AnalysisException:
            return []

    def steps(self, run_id: str) -> dict[str, tuple[int, dict]]:
        """Finished steps of a run: step name to (row count, detail).

        Every validation has a marker of its own; the latest finished one
        stands for the step ``dq_exceptions``.
        """
        found = {
            r["step"]: (r["row_count"], json.loads(r["detail"] or "{}"))
            for r in self._markers(f"{self.root}/runs/{run_id}/_done/*")
        }
        validations = sorted(step for step in found if step.startswith(VALIDATION))
        if validations:
            found[EXCEPTIONS] = found[validations[-1]]
        return {step: v for step, v in found.items() if not step.startswith(VALIDATION)}

    def mark_validation(self, run_id: str, rows: int, detected_at: dt.datetime, parts: Sequence[str], keep: bool = False) -> None:
        """Record a finished validation and the parts of ``dq_exceptions`` that hold its rows."""
        detail = {"detected_at": detected_at.astimezone(dt.timezone.utc).isoformat(), "parts": list(parts), "kept": keep}
        self.mark(run_id, VALIDATION + new_run_id(), rows, detail)

    def read_exceptions(self, run_id: str) -> DataFrame:
        """The exceptions of the latest finished validation of a run; empty before the first."""
        _, detail = self.steps(run_id).get(EXCEPTIONS, (0, {}))
        if not detail:
            return self.spark.createDataFrame([], schemas.DQ_EXCEPTIONS)
        return self.read_table(run_id, EXCEPTIONS, schemas.DQ_EXCEPTIONS, detail["parts"])

    def read_history(self) -> DataFrame:
        """The rows of all validations kept in ``dq_exceptions``, the latest for each run time."""
        kept = {}
        for r in sorted(self._markers(f"{self.root}/runs/*/_done/{VALIDATION}*"), key=lambda r: r["step"]):
            detail = json.loads(r["detail"])
            if detail["kept"]:
                kept[detail["detected_at"]] = detail["parts"]
        parts = [part for own in kept.values() for part in own]
        if not parts:
            return self.spark.createDataFrame([], schemas.DQ_EXCEPTIONS)
        return self.read_table("", EXCEPTIONS, schemas.DQ_EXCEPTIONS, parts)

    # --- what readers see ------------------------------------------------------
    def show(self, run_id: str) -> None:
        """Let the SQL names of this warehouse, in any session, read the tables of a run from now on."""
        now = f"{dt.datetime.now(dt.timezone.utc):%Y-%m-%dT%H:%M:%S.%f}"
        rows = [(name, detail.get("parts", [run_id]), now) for name, (_, detail) in self.steps(run_id).items() if name in NAMED]
        if rows:
            shown = self.spark.createDataFrame(rows, "name string, parts array<string>, since string")
            shown.coalesce(1).write.json(f"{self.root}/current/{new_run_id()}")

    def select_current(self, name: str) -> str:
        """SQL text that reads a table as it is when the query runs.

        The parts to read are looked up first and only their folders are read.
        """
        columns = ", ".join(NAMED[name].fieldNames())
        parts = f"SELECT max_by(parts, since) FROM json.`{self.root}/current/*` WHERE name = '{name}'"
        return f"SELECT {columns} FROM parquet.`{self.root}/tables/{name}` WHERE array_contains(({parts}), run)"

    def latest_published(self) -> str | None:
        """The most recent published run, or None."""
        runs = [r["run_id"] for r in self._markers(f"{self.root}/runs/*/_done/{PUBLISHED}")]
        return max(runs) if runs else None

    def publish(self, run_id: str, row_count: int, inputs: str | None) -> None:
        """Make a run visible to readers; its marker carries a snapshot of the run's steps."""
        steps = {k: [v[0], v[1]] for k, v in self.steps(run_id).items()}
        self.mark(run_id, PUBLISHED, row_count, {"inputs": inputs, "steps": steps})
        self.show(run_id)

    def latest_published_steps(self, inputs: str | None = None) -> tuple[str | None, dict[str, tuple[int, dict]]]:
        """The most recent published run built from ``inputs`` and its steps.

        Only the publication markers are read, one per run, each holding a
        snapshot of its run's steps. ``inputs`` is a fingerprint of the feed.
        """
        published = {}
        for r in self._markers(f"{self.root}/runs/*/_done/{PUBLISHED}"):
            detail = json.loads(r["detail"] or "{}")
            if inputs is None or detail.get("inputs") == inputs:
                published[r["run_id"]] = detail
        if not published:
            return None, {}
        run_id = max(published)
        return run_id, {k: (v[0], v[1]) for k, v in published[run_id].get("steps", {}).items()}

    def read_table(self, run_id: str, name: str, schema: StructType, parts: Sequence[str] = ()) -> DataFrame:
        """A table of a run: its own part, or the given ones."""
        return self.spark.read.schema(schema).parquet(*[self.table_path(part, name) for part in parts or [run_id]])

    def read_newest(self, name: str, schema: StructType) -> DataFrame:
        """The newest finished copy of a table, whichever run wrote it; empty before the first."""
        runs = {r["run_id"]: json.loads(r["detail"] or "{}") for r in self._markers(f"{self.root}/runs/*/_done/{name}")}
        if not runs:
            return self.spark.createDataFrame([], schema)
        return self.read_table(max(runs), name, schema, runs[max(runs)].get("parts", ()))

    def read_model(self, run_id: str, steps: dict[str, tuple[int, dict]] | None = None) -> StarModel:
        """The stored model of a run, with the sizes and calendar bounds its markers hold."""
        steps = steps if steps is not None else self.steps(run_id)

        def rows(step: str) -> int | None:
            return steps[step][0] if step in steps else None

        def table(name: str) -> DataFrame:
            parts = steps.get(name, (0, {}))[1].get("parts", ())
            return self.read_table(run_id, name, schemas.MODEL_TABLES[name], parts)

        bounds = steps.get("dim_date", (0, {}))[1].get("bounds")
        return StarModel(
            dim_date=table("dim_date"),
            dim_account=table("dim_account"),
            dim_merchant=table("dim_merchant"),
            fact_transaction=table("fact_transaction"),
            calendar=tuple(bounds) if bounds else None,
            date_rows=rows("dim_date"),
            account_rows=rows("dim_account"),
            merchant_rows=rows("dim_merchant"),
            stg_transactions=table("stg_transactions"),
        )
