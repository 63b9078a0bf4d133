"""The trip table, the zone dimension and the load manifest on shared storage.

Layout below ``root``::

    rows/job=J/kept=true/service=S/source_month=M/load_id=L/  kept rows of one loaded unit
    rows/job=J/kept=false/...                     dropped rows and their rule
    cells/job=J/                                  trips of each load summed up by zone, day and band
    durations/job=J/                              trips of each load counted by duration
    zones/load_id=L/                              one version of the dimension
    zones_log/                                    one row per zones version
    manifest/commit=N/                            one row per unit load of a commit
    moves/commit=N/                               where compaction put the rows of loads
    claims/                                       empty files, each created by one job only

Replacing a unit writes its rows to a folder of its own and then adds one manifest row: that is
the commit. Readers resolve the load that counts for every unit once and read exactly those
folders, so a reader never sees a unit half replaced or twice, and a write stopped before its
manifest row leaves only an unreferenced folder.

Several jobs may load at once. Each commit first claims its number, so all commits have one order. Of
a unit's loads the latest landing counts, whichever commits first.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType, TimestampType

from ridelake.operators.cleaning import reject_rule
from ridelake.operators.zones import zones_from_lookup
from ridelake.plans.bench import duration_counts, quantiles_of_counts
from ridelake.plans.evidence import EvidenceInputs, evidence_cells
from ridelake.schema import MANIFEST, TRIP_COLUMNS, TRIPS, ZONES, CleaningRules
from ridelake.sources.tables import parquet_if_any
from ridelake.store.files import StoreFiles

UNIT_KEY = ["service", "month", "chunk"]

#: A folder of more rows, or of a larger delivered file, is dealt out to several tasks.
PIECE_ROWS = 1_000_000
PIECE_BYTES = 32 << 20

_STORED = StructType(list(TRIPS.fields) + [StructField("load_id", StringType(), False)])
_QUARANTINE = StructType(list(TRIPS.fields) + [StructField("rule", StringType(), True), StructField("load_id", StringType(), False)])
_MOVES = "load_id string, service string, month date, delivery_id bigint, to_job string, sequence bigint"
_CELLS = "load_id string, service string, month date, zone_id smallint, day date, band int, trips bigint, passenger_payments double, wait_sum double, wait_count bigint"
_DURATIONS = "load_id string, service string, second int, trips bigint"
_ZONES_LOG = StructType([StructField("load_id", StringType(), False), StructField("loaded_at", TimestampType(), False)])


@dataclass(frozen=True)
class Landing:
    """One delivered month file: the unit it belongs to and its identity."""

    delivery_id: int
    service: str
    file_month: dt.date
    chunk: int
    file_name: str | None = None
    file_bytes: int | None = None
    landed_at: dt.datetime | None = None


_Result = TypeVar("_Result")


class TripStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = StoreFiles(spark, self.root)
        #: Folders of rows that this object wrote; compaction removes no others.
        self._written: set[str] = set()
        #: For each log the number after this object's last commit: all before it are taken.
        self._next: dict[str, int] = {}

    # ------------------------------------------------------------ paths

    @property
    def rows_root(self) -> str:
        return f"{self.root}/rows"

    @staticmethod
    def _folder(load: dict, kept: bool) -> str:
        """Where the rows of a load are, below the root."""
        return f"rows/job={load['job']}/kept={str(kept).lower()}/service={load['service']}/source_month={load['month'].isoformat()}/load_id={load['load_id']}"

    def _read(self, schema: StructType | str, path: str) -> DataFrame | None:
        return parquet_if_any(self.spark, schema, path)

    # ------------------------------------------------------------ zones

    def load_zones(self, lookup: DataFrame) -> DataFrame:
        """Replace the zone dimension with the lookup's rows (new version, then
        a zones-log row as the commit)."""
        load_id = uuid.uuid4().hex
        zones_from_lookup(lookup).coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/zones/load_id={load_id}")
        log = self.spark.createDataFrame([(load_id, dt.datetime.now())], _ZONES_LOG)
        log.coalesce(1).write.mode("append").parquet(f"{self.root}/zones_log")
        return self.zones()

    def has_zones(self) -> bool:
        return self._read(_ZONES_LOG, f"{self.root}/zones_log") is not None

    def zones(self) -> DataFrame:
        log = self._read(_ZONES_LOG, f"{self.root}/zones_log")
        if log is None:
            return self.spark.createDataFrame([], ZONES)
        latest = log.orderBy(F.col("loaded_at").desc(), F.col("load_id").desc()).first()
        return self.spark.read.schema(ZONES).parquet(f"{self.root}/zones/load_id={latest['load_id']}")

    # ------------------------------------------------------------ manifest

    def _commit(self, log: str, records: list[dict], schema: StructType | str) -> None:
        """Add records to a log under the next free number, which becomes their sequence. A job that finds the number taken tries the next."""
        if log not in self._next:
            last = self._read("sequence bigint", f"{self.root}/{log}")
            self._next[log] = (last.agg(F.max("sequence")).first()[0] if last else None) or 0
        number = self._next[log]
        while not self.files.claim(f"claims/{log}-{number}"):
            number += 1
        self._next[log] = number + 1
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        # An Arrow table needs no Python worker, which takes most of the time of a small commit.
        numbered = pa.Table.from_pylist([{x: (r | {"sequence": number})[x] for x in schema.names} for r in records])
        rows = self.spark.createDataFrame(numbered, schema)
        rows.coalesce(1).write.parquet(f"{self.root}/{log}/commit={number}")

    def manifest_log(self) -> DataFrame:
        """Every committed unit load, including superseded ones."""
        log = self._read(MANIFEST, f"{self.root}/manifest")
        return log.drop("commit") if log is not None else self.spark.createDataFrame([], MANIFEST)

    def manifest(self) -> DataFrame:
        """The load that counts for every unit: that of the latest landing, or the last one made in its place."""
        latest = Window.partitionBy(*UNIT_KEY).orderBy(*(F.col(x).desc_nulls_last() for x in ("landed_at", "landed_id", "sequence")))
        return self.manifest_log().withColumn("_r", F.row_number().over(latest)).filter(F.col("_r") == 1).drop("_r")

    # ------------------------------------------------------------ trips

    def _moves(self) -> dict[str, dict]:
        """For every load that compaction moved, its last move."""
        moves = self._read(_MOVES, f"{self.root}/moves")
        rows = [r.asDict() for r in moves.collect()] if moves is not None else []
        return {r["load_id"]: r for r in sorted(rows, key=lambda r: r["sequence"])}

    def _placed(self, loads: Sequence, moves: dict[str, dict]) -> list[dict]:
        """Loads with the folder that now has their kept rows; one that kept nothing has no folder."""
        loads = [r if isinstance(r, dict) else r.asDict() for r in loads]
        return [r | ({"job": moves[r["load_id"]]["to_job"], "load_id": moves[r["load_id"]]["to_job"]} if r["load_id"] in moves else {}) for r in loads if r["loaded_rows"]]

    def trips(self, loads: Sequence | None = None) -> DataFrame:
        """The trip table as of the latest manifest (or the given manifest rows).

        The manifest is resolved once, so the returned DataFrame is one
        consistent snapshot even while loads go on.
        """
        # Moves first: a load moved after that is still found where it was.
        moves = self._moves()
        placed = self._placed(self.manifest().collect() if loads is None else loads, moves)
        if not placed:
            return self.spark.createDataFrame([], TRIPS)
        paths = sorted({f"{self.root}/{self._folder(r, True)}" for r in placed})
        df = self.spark.read.schema(_STORED).option("basePath", self.rows_root).parquet(*paths)
        # A merged folder may hold loads that were replaced, or that nobody asked for.
        wanted = {(r["load_id"], r["delivery_id"]) for r in placed}
        gone = defaultdict(list)
        for r in moves.values():
            if (r["to_job"], r["delivery_id"]) not in wanted:
                gone[r["to_job"]].append(r["delivery_id"])
        for job, deliveries in gone.items():
            if job in {r["load_id"] for r in placed}:
                df = df.where(~((F.col("load_id") == job) & F.col("delivery_id").isin(deliveries)))
        return df.select(*TRIP_COLUMNS)

    def on_trips(self, use: Callable[[DataFrame], _Result]) -> _Result:
        """use(trips), again with the present table if compaction has removed files of the one that it began with."""
        while True:
            moves = self._moves()
            try:
                return use(self.trips())
            except Exception as e:
                if self._moves() == moves or not any(x in str(e) for x in ("FILE_NOT_EXIST", "FileNotFound", "PATH_NOT_FOUND")):
                    raise

    def quarantine(self) -> DataFrame:
        rows = self.manifest().where("raw_rows > loaded_rows").collect()
        if not rows:
            return self.spark.createDataFrame([], StructType(_QUARANTINE.fields[:-1]))
        paths = [f"{self.root}/{self._folder(r, False)}" for r in rows]
        df = self.spark.read.schema(_QUARANTINE).option("basePath", self.rows_root).parquet(*paths)
        return df.select(*_QUARANTINE.names[:-1])

    def evidence_inputs(self) -> EvidenceInputs:
        """What the evidence report needs, from the summaries written with each load: no trip is read."""
        manifest = self.manifest()
        cells = self._read(_CELLS, f"{self.root}/cells")
        if cells is None:
            cells = self.spark.createDataFrame([], _CELLS)
        keys = ["service", "month", "zone_id", "day", "band"]
        sums = [F.sum(x).alias(x) for x in ("trips", "passenger_payments", "wait_sum", "wait_count")]
        return EvidenceInputs(cells.join(manifest.select("load_id"), "load_id", "left_semi").groupBy(*keys).agg(*sums), self.zones(), manifest)

    def duration_quantiles(self) -> DataFrame:
        """Median, 90th and 99th percentile of trip duration per service, from the counts written with each load: no trip is read."""
        counts = self._read(_DURATIONS, f"{self.root}/durations")
        if counts is None:
            counts = self.spark.createDataFrame([], _DURATIONS)
        return quantiles_of_counts(counts.join(self.manifest().select("load_id"), "load_id", "left_semi"))

    # ------------------------------------------------------------ writes

    def claim_landing(self, landing: Landing, lease: float) -> bool:
        """Whether the caller is the one to load a landing. A claim older than `lease` seconds can be taken over."""
        attempt = 0
        while not self.files.claim(f"claims/landing-{landing.delivery_id}-{attempt}"):
            if self.files.age(f"claims/landing-{landing.delivery_id}-{attempt}") < lease:
                return False
            attempt += 1
        return True

    def _write_rows(self, rows: DataFrame, job: str) -> None:
        """Rows, which say in `kept` and `load_id` where they go, in files of even size, each sorted by pickup time.

        Spark splits a large folder only between the tasks that read its rows. `pieces` says into how many
        parts to deal it out besides, so that nothing depends on how much one of them reads.
        """
        folder = ["kept", "service", "source_month", "load_id"]
        pieces = rows.withColumn("piece", F.pmod(F.xxhash64("pickup_at", "dropoff_at"), "pieces")).drop("pieces")
        dealt = pieces.hint("rebalance", *folder, "piece").drop("piece")
        dealt.sortWithinPartitions(*folder, "pickup_at").write.partitionBy(*folder).parquet(f"{self.rows_root}/job={job}")

    def replace_units(
        self,
        landings: list[Landing],
        rows: DataFrame,
        rules: CleaningRules = CleaningRules(),
        before_commit: Callable[[Landing], None] | None = None,
        place: tuple[dt.datetime | None, int] | None = None,
        one_by_one: bool = False,
    ) -> list[dict]:
        """Load many landings in one job: one partitioned write of all their rows, kept
        and dropped, then one manifest commit, or with ``one_by_one`` a commit for each landing.

        ``rows`` are the normalised rows of ``landings``. Each landing has a load of its own;
        of several for one unit the latest landing counts. ``place`` gives the loads the rank of
        another landing, (landed_at, delivery_id). A hot unit is split into several files.
        Returns the manifest records.
        """
        if not landings:
            return []
        started, job = time.perf_counter(), uuid.uuid4().hex
        ids = {int(x.delivery_id): f"{job}-{k}" for k, x in enumerate(landings)}
        sizes = [{"__did": int(x.delivery_id), "load_id": ids[int(x.delivery_id)], "pieces": 1 + (x.file_bytes or 0) // PIECE_BYTES} for x in landings]
        # One row for each landing. Without the hint Spark may shuffle all rows for this join.
        loads = F.broadcast(self.spark.createDataFrame(pa.Table.from_pylist(sizes)))
        tagged = rows.join(loads, rows["delivery_id"] == loads["__did"]).drop("__did").withColumn("rule", reject_rule(rules))
        self._write_rows(tagged.withColumn("kept", F.isnull("rule")), job)
        kept_rows, dropped_rows = (self._read(_STORED, f"{self.rows_root}/job={job}/kept={x}") for x in ("true", "false"))
        kept_counts = dropped_counts = {}
        if kept_rows is not None:
            evidence_cells(kept_rows, further=("load_id",)).write.parquet(f"{self.root}/cells/job={job}")
            duration_counts(kept_rows, further=("load_id",)).write.parquet(f"{self.root}/durations/job={job}")
            # The summary has each kept row in one of its counts, so the rows need not be read again to count them.
            durations = self.spark.read.schema(_DURATIONS).parquet(f"{self.root}/durations/job={job}")
            kept_counts = dict(durations.groupBy("load_id").agg(F.sum("trips")).collect())
        if dropped_rows is not None:
            dropped_counts = dict(dropped_rows.groupBy("load_id").count().collect())
        seconds, now, all_rows = time.perf_counter() - started, dt.datetime.now(dt.UTC), sum(kept_counts.values()) + sum(dropped_counts.values())
        records = []
        for x in landings:
            load_id = ids[int(x.delivery_id)]
            landed_at, landed_id = place or (x.landed_at, int(x.delivery_id))
            kept, dropped = kept_counts.get(load_id, 0), dropped_counts.get(load_id, 0)
            records.append({
                "service": x.service, "month": x.file_month, "chunk": int(x.chunk), "file_name": x.file_name,
                "delivery_id": int(x.delivery_id), "file_bytes": x.file_bytes, "raw_rows": kept + dropped, "loaded_rows": kept,
                # The job's time is shared among its loads by their rows.
                "seconds": seconds * (kept + dropped) / all_rows if all_rows else 0.0,
                "load_id": load_id, "loaded_at": now, "job": job, "landed_at": landed_at, "landed_id": landed_id,
            })
        size = 1 if one_by_one else len(landings)
        for i in range(0, len(landings), size):
            own = records[i : i + size]
            if before_commit is not None:
                for x in landings[i : i + size]:
                    before_commit(x)
            self._commit("manifest", own, MANIFEST)
            self._written.update(self._folder(r, kept) for r in own for kept in (True, False))
        return records

    def replace_unit(self, landing: Landing, rows: DataFrame, rules: CleaningRules = CleaningRules()) -> dict:
        """Replace the landing's unit with its normalised ``rows``, all or nothing, also if a later landing is loaded.

        Loading the same landing again yields the same visible rows.
        """
        unit = (F.col("service") == landing.service) & (F.col("month") == F.lit(landing.file_month)) & (F.col("chunk") == int(landing.chunk))
        now, place = self.manifest().where(unit).first(), (landing.landed_at, int(landing.delivery_id))
        if now is not None:
            place = max(place, (now["landed_at"], now["landed_id"]), key=lambda x: (x[0] or dt.datetime.min, x[1]))
        return self.replace_units([landing], rows, rules, place=place)[0]

    # ------------------------------------------------------------ compaction

    def compact(self, before_commit: Callable[[], None] | None = None) -> None:
        """Merge the files of each service and month, then remove the folders that no reader needs any more.

        The merged files are committed before anything is removed, and a stop leaves at most files
        that the next run removes. Loads may go on meanwhile: a move changes where rows lie, not which
        load counts. Only folders that this object wrote are removed. One compaction at a time.
        """
        loads, months = {r["delivery_id"]: r for r in self.manifest().collect()}, defaultdict(list)
        for r in self._placed(list(loads.values()), self._moves()):
            months[r["service"], r["month"]].append(r)
        split = [r for rows in months.values() if len({self._folder(r, True) for r in rows}) > 1 for r in rows]
        if split:
            job = uuid.uuid4().hex
            self._written.update(self._folder(r | {"job": job, "load_id": job}, True) for r in split)
            moved = [loads[r["delivery_id"]] for r in split]
            sizes = [(*month, 1 + sum(r["loaded_rows"] for r in rows) // PIECE_ROWS) for month, rows in months.items()]
            pieces = self.spark.createDataFrame(sizes, "service string, source_month date, pieces bigint")
            merged = self.trips(moved).join(F.broadcast(pieces), ["service", "source_month"], "left")
            self._write_rows(merged.withColumns({"kept": F.lit(True), "load_id": F.lit(job)}), job)
            if before_commit is not None:
                before_commit()
            fields = ("load_id", "service", "month", "delivery_id")
            self._commit("moves", [{x: r[x] for x in fields} | {"to_job": job} for r in moved], _MOVES)
        current = self.manifest().collect()
        needed = {self._folder(r, True) for r in self._placed(current, self._moves())} | {self._folder(r.asDict(), False) for r in current}
        for folder in self._written - needed:
            self.files.remove(folder)
            self._written.discard(folder)

    def stored_rows(self) -> DataFrame:
        """Trip rows in all files below the store, whether readers use them or not, per (service, source_month)."""
        rows = self._read(StructType([*_STORED.fields, StructField("kept", BooleanType())]), self.rows_root)
        if rows is None:
            return self.spark.createDataFrame([], "service string, source_month date, stored_rows bigint")
        return rows.where("kept").groupBy("service", "source_month").agg(F.count("*").alias("stored_rows"))
