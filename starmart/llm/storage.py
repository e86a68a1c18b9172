"""Tables that cut lineage: written once to the cluster's shared folder and read back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from starmart.sources.warehouse import shared_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below ``spark.checkpoint.dir`` and return the written table.

    Later steps read the files, so a lost executor costs a re-read and never a
    recomputation, and values drawn while writing cannot change afterwards.
    """
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
