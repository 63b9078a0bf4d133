"""Import of a folder of month files whose columns and types differ from file to file.

A file is named by its delivery, as in ``17.parquet``; the landing log says which service and
month it is. Files are read with their own schemas and written as one raw table per service.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, NumericType, StringType, StructType

from ridelake.sources.tables import RAW_TABLE_OF_SERVICE, LandedData

log = logging.getLogger(__name__)

#: Files whose schemas are read side by side.
_AT_ONCE = 16

_DELIVERY = r"/(\d+)\.parquet(?:/[^/]*)?$"


def _common(types: list[DataType]) -> DataType:
    """A type that holds the values of all: the same one, else double for numbers, else text."""
    if len(set(types)) == 1:
        return types[0]
    return DoubleType() if all(isinstance(t, NumericType) for t in types) else StringType()


def _fields(schema: StructType) -> dict[str, DataType]:
    return {f.name.lower(): f.dataType for f in schema.fields if f.name.lower() != "delivery_id"}


def _schema_or_error(spark: SparkSession, path: str) -> StructType | str:
    try:
        return spark.read.parquet(path).schema
    except (PySparkException, Py4JJavaError) as e:
        log.warning("%s cannot be read", path)
        return str(getattr(e, "java_exception", e)).splitlines()[0]


def import_month_folder(spark: SparkSession, folder: str, landed_files: DataFrame, out: str) -> tuple[LandedData, DataFrame]:
    """Write ``{out}/{raw table}`` for each service from the month files in ``folder``.

    Returns the landed data over these tables and a report with one row per file: path,
    delivery_id, status (`imported`, `unreadable` or `unknown`: no landing of a known service)
    and the error. Column names are matched without regard to case and written in lower case;
    a column that a file lacks is null there. Files with equal columns are read together, so
    the plan grows with the number of layouts, not of files.
    """
    # Only the paths are read here, not the contents.
    listed = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
        .select("path", F.regexp_extract("path", _DELIVERY, 1).try_cast("bigint").alias("delivery_id"))
        .join(landed_files.select("delivery_id", "service"), "delivery_id", "left").orderBy("path").collect()
    )
    with ThreadPoolExecutor(_AT_ONCE) as pool:
        schemas = list(pool.map(lambda r: _schema_or_error(spark, r["path"]), listed))
    layouts, report = defaultdict(list), []
    for (path, delivery, service), schema in zip(((r["path"], r["delivery_id"], r["service"]) for r in listed), schemas, strict=True):
        status, error = "unknown", None
        if isinstance(schema, str):
            status, error = "unreadable", schema
        elif service in RAW_TABLE_OF_SERVICE:
            layouts[service, schema].append(path)
            status = "imported"
        report.append((path, delivery, status, error))

    raw = {}
    for service, table in RAW_TABLE_OF_SERVICE.items():
        own = [(schema, paths) for (of, schema), paths in layouts.items() if of == service]
        types = defaultdict(list)
        for schema, _ in own:
            for name, kind in _fields(schema).items():
                types[name].append(kind)
        parts = [
            spark.read.schema(schema).parquet(*paths).select(
                F.regexp_extract("_metadata.file_path", _DELIVERY, 1).cast("bigint").alias("delivery_id"),
                *[F.col(f"`{name}`").cast(_common(kinds)).alias(name) for name, kinds in types.items() if name in _fields(schema)],
            )
            for schema, paths in own
        ] or [spark.createDataFrame([], "delivery_id bigint")]
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).write.parquet(f"{out}/{table}")
        raw[service] = spark.read.parquet(f"{out}/{table}")

    def no_zones() -> DataFrame:
        raise ValueError("a folder of month files has no zone lookup")

    return LandedData(landed_files, raw, no_zones), spark.createDataFrame(report, "path string, delivery_id bigint, status string, error string")
