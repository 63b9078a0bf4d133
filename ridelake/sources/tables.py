"""The landed inputs of one deployment as DataFrames.

A landing is one delivered month file (service, month, chunk). Its rows live in
the raw table of its service with the landing's ``delivery_id``; each service's
raw table keeps that service's own column names and types.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

RAW_TABLE_OF_SERVICE = {"yellow": "yellow_raw", "green": "green_raw", "fhvhv": "hvfhv_raw"}


def parquet_if_any(spark: SparkSession, schema: StructType | str, path: str) -> DataFrame | None:
    """The Parquet data at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


@dataclass(frozen=True)
class LandedData:
    """Landing log, raw rows per service and the zone lookup."""

    landed_files: DataFrame
    raw: dict[str, DataFrame]
    read_zones: Callable[[], DataFrame]

    @property
    def zone_lookup(self) -> DataFrame:
        """Opened only when asked for, so that a missing lookup stops nothing else."""
        return self.read_zones()

    @classmethod
    def from_dir(cls, spark: SparkSession, root: str) -> "LandedData":
        """Read ``{root}/{table}.parquet`` for the landing log, the three raw
        tables and the zone lookup. Each raw table is read on its own, with its
        own schema: schemas are never merged across services."""

        def read(name: str) -> DataFrame:
            return spark.read.parquet(os.path.join(root, f"{name}.parquet"))

        return cls(
            landed_files=read("landed_files"),
            raw={svc: read(table) for svc, table in RAW_TABLE_OF_SERVICE.items()},
            read_zones=lambda: read("zone_lookup"),
        )

    def raw_rows_of(self, service: str) -> DataFrame:
        return self.raw[service]
