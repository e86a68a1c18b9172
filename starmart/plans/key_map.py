"""Surrogate keys that outlive rebuilds: a stored map from natural ids to keys.

A model build numbers its dimensions afresh, so a new account can move the keys
of all accounts behind it. A key map never does that: every build adds the ids
it has not seen before, with the next numbers, and leaves the others alone.
Stored facts and saved reports that use these keys stay valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, StringType, StructType

from starmart.operators.keys import add_surrogate_key
from starmart.sources.warehouse import Warehouse, new_run_id


class KeyMap:
    """The keys of one kind of id, kept in a warehouse; one build at a time may extend them.

    Each build writes its new ids as a part of its own and marks it afterwards.
    A build that stops earlier has given no keys and can simply be repeated.
    """

    def __init__(self, warehouse: Warehouse, name: str, id_type: DataType = StringType()):
        self.warehouse = warehouse
        self.table = f"keys-{name}"
        self.schema = StructType().add("id", id_type).add("key", IntegerType()).add("build", StringType())

    def _parts(self) -> dict[str, int]:
        return {part: rows for part, (rows, _) in self.warehouse.steps(self.table).items()}

    def read(self) -> DataFrame:
        """``id, key, build``: every id with its key and the label of the build that gave it."""
        return self._read(sorted(self._parts()))

    def _read(self, parts: list[str]) -> DataFrame:
        if not parts:
            return self.warehouse.spark.createDataFrame([], self.schema)
        return self.warehouse.read_table("", self.table, self.schema, parts)

    def extend(self, master: DataFrame, id_column: str, build: str | None = None) -> int:
        """Give a key to every id of ``master`` that has none yet; return how many were new.

        New ids are numbered in their order, text in binary order, from one above the
        highest key. Null ids get no key, and rows that share an id share its key.
        """
        ids = master.select(F.col(id_column).alias("id")).where("id is not null").distinct()
        parts = self._parts()
        given = sum(parts.values())
        new, rows = add_surrogate_key(ids.join(self._read(sorted(parts)), "id", "left_anti"), "key", ["id"])
        if rows:
            part = new_run_id()
            numbered = new.select("id", (F.col("key") + given).cast("int").alias("key"), F.lit(build).cast("string").alias("build"))
            self.warehouse.write_table(numbered, part, self.table)
            self.warehouse.mark(self.table, part, rows)
        return rows
