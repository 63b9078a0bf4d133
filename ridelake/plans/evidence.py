"""Three-month evidence report: coverage, calendar-normalised trends and ranked
rises and falls of zone/time-band segments.

Only one pass reads trips: ``evidence_cells`` aggregates them to one row per
(service, month, pickup zone, pickup day, six-hour band), a table bounded by
the calendar and the zone list, whatever the number of trips. Every section
is DataFrame work on that aggregate, the load manifest and a small calendar
grid; nothing is collected.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass, replace

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from ridelake.functions import hour_of, iso_weekday, pct, pickup_date, ratio, round_half_away as R
from ridelake.operators.scope import check_borough, check_services
from ridelake.schema import BOROUGHS, SERVICES, TIME_BANDS, EvidenceParams


# ---------------------------------------------------------------- parameters


def parse_month(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.date):
        return value.replace(day=1)
    try:
        y, m = str(value).split("-")
        return dt.date(int(y), int(m), 1)
    except ValueError as e:
        raise ValueError(f"not a month (yyyy-MM): {value!r}") from e


def add_months(month: dt.date, n: int) -> dt.date:
    return (pd.Period(month, "M") + n).start_time.date()


def validated(params: EvidenceParams, today: dt.date | None = None) -> EvidenceParams:
    """Check the evidence parameters; an invalid value raises."""
    end = parse_month(params.end_month)
    today = today or dt.date.today()
    if add_months(end, 1) > today:
        raise ValueError(f"end month {params.end_month} is not finished")
    check_services(params.services)
    check_borough(params.borough)
    return params


def window_months(params: EvidenceParams) -> list[dt.date]:
    end = parse_month(params.end_month)
    return [add_months(end, k) for k in range(1 - params.months, 1)]


def month_label(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM")


# ---------------------------------------------------------------- calendar grid

_GRID = StructType(
    [
        StructField("service", StringType(), False),
        StructField("service_order", IntegerType(), False),
        StructField("month", DateType(), False),
        StructField("month_index", IntegerType(), False),
        StructField("calendar_days", IntegerType(), False),
        StructField("weekday_days", IntegerType(), False),
        StructField("weekend_days", IntegerType(), False),
    ]
)


def _days(month: dt.date) -> tuple[int, int, int]:
    n = calendar.monthrange(month.year, month.month)[1]
    weekend = sum(1 for d in range(1, n + 1) if dt.date(month.year, month.month, d).isoweekday() >= 6)
    return n, n - weekend, weekend


def month_grid(spark: SparkSession, params: EvidenceParams) -> DataFrame:
    """One row per (service, window month) with the month's calendar: total,
    weekday and weekend days. Rows exist whether or not anything was loaded."""
    rows = []
    for i, month in enumerate(window_months(params), start=1):
        n, wd, we = _days(month)
        for j, svc in enumerate(params.services):
            rows.append((svc, j, month, i, n, wd, we))
    return spark.createDataFrame(rows, _GRID)


# ---------------------------------------------------------------- trip aggregate


def evidence_cells(trips: DataFrame, services=SERVICES, months: list[dt.date] | None = None, further: tuple[str, ...] = ()) -> DataFrame:
    """Trips per (service, month = source_month, pickup zone, pickup day, band)
    with payments and waits of 0..180 minutes; optionally restricted to months,
    or apart by further columns.

    The month restriction is on ``source_month``, the table's partition column.
    """
    t = trips
    if set(services) != set(SERVICES):
        t = t.filter(F.col("service").isin(*services))
    if months is not None:
        t = t.filter(F.col("source_month").isin(*months))
    good_wait = F.col("wait_min").between(F.lit(0.0), F.lit(180.0))
    return t.groupBy(
        *further,
        "service",
        F.col("source_month").alias("month"),
        F.col("pu_location_id").alias("zone_id"),
        pickup_date(F.col("pickup_at")).alias("day"),
        F.floor(hour_of(F.col("pickup_at")) / F.lit(6)).cast("int").alias("band"),
    ).agg(
        F.count("*").alias("trips"),
        F.sum("total").alias("passenger_payments"),
        F.sum(F.when(good_wait, F.col("wait_min"))).alias("wait_sum"),
        F.count(F.when(good_wait, F.col("wait_min"))).alias("wait_count"),
    )


@dataclass(frozen=True)
class EvidenceInputs:
    """One consistent snapshot: trip cells, zones and the load manifest."""

    cells: DataFrame
    zones: DataFrame
    manifest: DataFrame

    @classmethod
    def build(cls, trips: DataFrame, zones: DataFrame, manifest: DataFrame, months=None, services=SERVICES):
        return cls(evidence_cells(trips, services, months), zones, manifest)

    def persist(self) -> "EvidenceInputs":
        return replace(self, cells=self.cells.persist(), manifest=self.manifest.persist())


def _in_window(df: DataFrame, params: EvidenceParams, month_col: str = "month") -> DataFrame:
    return df.filter(F.col(month_col).isin(*window_months(params)) & F.col("service").isin(*params.services))


# ---------------------------------------------------------------- sections


def import_manifest(inputs: EvidenceInputs, params: EvidenceParams) -> DataFrame:
    """Manifest of the window: units, raw and loaded rows per (service, month)."""
    return (
        _in_window(inputs.manifest, params)
        .groupBy("service", "month")
        .agg(
            F.count("*").alias("files"),
            F.sum("raw_rows").cast("bigint").alias("raw_rows"),
            F.sum("loaded_rows").cast("bigint").alias("loaded_rows"),
        )
    )


def coverage_observed(inputs: EvidenceInputs, params: EvidenceParams) -> DataFrame:
    """Observed trips and pickup days per (service, month); never borough-restricted."""
    return (
        _in_window(inputs.cells, params)
        .groupBy("service", "month")
        .agg(
            F.sum("trips").cast("bigint").alias("trips"),
            F.count_distinct("day").alias("observed_days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )


def zone_band_evidence(inputs: EvidenceInputs, params: EvidenceParams) -> DataFrame:
    """Trips, payments and waits per (service, month, zone, weekend, band);
    zones left-joined (unknown ids named 'Unknown'); the borough, if given,
    keeps only zones of that borough."""
    cells = _in_window(inputs.cells, params)
    z = inputs.zones.select(F.col("location_id").alias("_zid"), F.col("zone").alias("_zone"), F.col("borough").alias("_borough"))
    joined = cells.join(z, cells["zone_id"] == z["_zid"], "left")
    if params.borough is not None:
        joined = joined.filter(F.col("_borough") == F.lit(params.borough))
    return joined.groupBy(
        "service",
        "month",
        "zone_id",
        F.coalesce(F.col("_zone"), F.lit("Unknown")).alias("zone"),
        F.coalesce(F.col("_borough"), F.lit("Unknown")).alias("borough"),
        (iso_weekday(F.col("day")) >= F.lit(6)).alias("weekend"),
        "band",
    ).agg(
        F.sum("trips").cast("bigint").alias("trips"),
        F.sum("passenger_payments").alias("passenger_payments"),
        F.sum("wait_sum").alias("wait_sum"),
        F.sum("wait_count").cast("bigint").alias("wait_count"),
    )


def _coverage_rows(inputs: EvidenceInputs, params: EvidenceParams) -> DataFrame:
    spark = inputs.cells.sparkSession
    grid = month_grid(spark, params)
    man = import_manifest(inputs, params).withColumn("_imported", F.lit(True))
    obs = coverage_observed(inputs, params).select("service", "month", F.col("trips").alias("_trips"), "observed_days")
    g = grid.join(man, ["service", "month"], "left").join(obs, ["service", "month"], "left")
    raw = F.coalesce(F.col("raw_rows"), F.lit(0)).cast("bigint")
    loaded = F.coalesce(F.col("loaded_rows"), F.lit(0)).cast("bigint")
    observed = F.coalesce(F.col("observed_days"), F.lit(0)).cast("bigint")
    trips = F.coalesce(F.col("_trips"), F.lit(0)).cast("bigint")
    return g.select(
        "month",
        "month_index",
        "service",
        "service_order",
        F.coalesce(F.col("_imported"), F.lit(False)).alias("imported"),
        raw.alias("raw_rows"),
        loaded.alias("loaded_rows"),
        observed.alias("observed_days"),
        F.col("calendar_days").alias("expected_days"),
        R(pct(raw - loaded, raw), 2).alias("excluded_pct"),
        ((loaded > 0) & (observed == F.col("calendar_days").cast("bigint")) & (trips == loaded)).alias("complete"),
    )


COVERAGE_COLUMNS = ["month", "service", "imported", "raw_rows", "loaded_rows", "observed_days", "expected_days", "excluded_pct", "complete"]


def coverage(inputs: EvidenceInputs, params: EvidenceParams) -> DataFrame:
    """Per window month and service: imported, rows, observed vs expected days,
    excluded share and whether the slice is complete."""
    rows = _coverage_rows(inputs, params)
    return rows.select(month_label(F.col("month")).alias("month"), *COVERAGE_COLUMNS[1:])


def readiness(inputs: EvidenceInputs, params: EvidenceParams) -> DataFrame:
    """One row: ready = every coverage row complete."""
    return _coverage_rows(inputs, params).agg(F.bool_and("complete").alias("ready"))


def quality_flags(inputs: EvidenceInputs, params: EvidenceParams) -> DataFrame:
    return _coverage_rows(inputs, params).agg(
        (~F.bool_and("complete")).alias("not_ready"),
        F.coalesce(F.bool_or(F.col("excluded_pct") > F.lit(5.0)), F.lit(False)).alias("high_exclusion"),
    )


def _gate(df: DataFrame, ready: DataFrame) -> DataFrame:
    """Rows of df only when the one-row ``ready`` frame says ready (a
    broadcast equi-join on a constant key with that single row)."""
    flag = ready.filter(F.col("ready")).select(F.lit(1).alias("_gate"))
    return df.withColumn("_gate", F.lit(1)).join(F.broadcast(flag), "_gate").drop("_gate")


MONTHLY_COLUMNS = ["month", "service", "trips", "calendar_days", "trips_per_day", "daily_change_pct", "share_pct", "passenger_payments"]


def _monthly_rows(inputs: EvidenceInputs, params: EvidenceParams) -> DataFrame:
    spark = inputs.cells.sparkSession
    grid = month_grid(spark, params)
    totals = (
        zone_band_evidence(inputs, params)
        .groupBy("service", "month")
        .agg(F.sum("trips").alias("_trips"), F.sum(F.coalesce(F.col("passenger_payments"), F.lit(0.0))).alias("_pay"))
    )
    g = grid.join(totals, ["service", "month"], "left")
    trips = F.coalesce(F.col("_trips"), F.lit(0)).cast("bigint")
    per_day = F.col("trips") / F.col("calendar_days")
    prev = F.lag(per_day).over(Window.partitionBy("service").orderBy("month"))
    month_total = F.sum("trips").over(Window.partitionBy("month"))
    return (
        g.withColumn("trips", trips)
        .select(
            "month",
            "month_index",
            "service",
            "service_order",
            "trips",
            "calendar_days",
            R(per_day, 2).alias("trips_per_day"),
            R(F.lit(100.0) * (ratio(per_day, prev) - F.lit(1.0)), 2).alias("daily_change_pct"),
            R(pct(F.col("trips"), month_total), 2).alias("share_pct"),
            R(F.coalesce(F.col("_pay"), F.lit(0.0)), 2).alias("passenger_payments"),
        )
    )


def monthly(inputs: EvidenceInputs, params: EvidenceParams) -> DataFrame:
    """Per window month and service: trips, calendar-normalised daily rate,
    change versus the previous month, share of the month and payments."""
    rows = _monthly_rows(inputs, params)
    return rows.select(month_label(F.col("month")).alias("month"), *MONTHLY_COLUMNS[1:])


CANDIDATE_COLUMNS = [
    "service", "zone_id", "zone", "borough", "day_type", "time_band", "previous_trips", "current_trips",
    "first_daily", "previous_daily", "current_daily", "daily_delta", "change_pct", "avg_wait_min",
]


def _in_windows(rows: DataFrame, ends: list[dt.date]) -> DataFrame:
    """Each month's rows once for every three-month window, named by its end month, that the month is part of.

    ``position`` is 0 for the window's first month and 2 for its last.
    """
    each = F.transform(F.array(*map(F.lit, range(3))), lambda k: F.struct(F.add_months("month", F.lit(2) - k).alias("end"), k.alias("position")))
    return rows.select("*", F.inline(each)).where(F.col("end").isin(*ends))


def _month_days(month: Column, weekend: Column) -> Column:
    """Weekdays or weekend days of the month that begins on a day."""
    return F.size(F.filter(F.sequence(month, F.last_day(month)), lambda day: (F.weekday(day) >= 5) == weekend))


def _segment_rows(inputs: EvidenceInputs, params: EvidenceParams, ends: list[dt.date]) -> DataFrame:
    """The segments of every window with enough trips in its last two months, whether the window is ready or not."""
    cells = zone_band_evidence(inputs, params).filter(
        F.col("zone_id").between(1, params.max_known_zone) & F.col("borough").isin(*params.known_boroughs)
    )

    def in_month(position: int, c: str) -> Column:
        return F.sum(F.when(F.col("position") == position, F.col(c)))

    per_segment = _in_windows(cells, ends).groupBy("end", "service", "zone_id", "zone", "borough", "weekend", "band").agg(
        F.coalesce(in_month(0, "trips"), F.lit(0)).cast("bigint").alias("t1"),
        F.coalesce(in_month(1, "trips"), F.lit(0)).cast("bigint").alias("previous_trips"),
        F.coalesce(in_month(2, "trips"), F.lit(0)).cast("bigint").alias("current_trips"),
        in_month(2, "wait_sum").alias("w_sum"),
        in_month(2, "wait_count").alias("w_count"),
    )
    d1, d2, d3 = (
        ratio(F.col(trips), _month_days(F.add_months("end", F.lit(k)), F.col("weekend")))
        for trips, k in (("t1", -2), ("previous_trips", -1), ("current_trips", 0))
    )
    band_label = F.element_at(F.array(*[F.lit(b) for b in TIME_BANDS]), F.col("band") + F.lit(1))
    return per_segment.filter(
        (F.col("previous_trips") >= F.lit(params.min_trips)) & (F.col("current_trips") >= F.lit(params.min_trips))
    ).select(
        "end",
        "service",
        "zone_id",
        "zone",
        "borough",
        F.when(F.col("weekend"), F.lit("weekend")).otherwise(F.lit("weekday")).alias("day_type"),
        band_label.alias("time_band"),
        "previous_trips",
        "current_trips",
        R(d1, 2).alias("first_daily"),
        R(d2, 2).alias("previous_daily"),
        R(d3, 2).alias("current_daily"),
        R(d3 - d2, 2).alias("daily_delta"),
        R(F.lit(100.0) * (ratio(d3, d2) - F.lit(1.0)), 2).alias("change_pct"),
        R(ratio(F.col("w_sum"), F.col("w_count")), 2).alias("avg_wait_min"),
        "weekend",
    )


def _candidate_rows(inputs: EvidenceInputs, params: EvidenceParams) -> DataFrame:
    return _gate(_segment_rows(inputs, params, [parse_month(params.end_month)]), readiness(inputs, params))


def candidates(inputs: EvidenceInputs, params: EvidenceParams) -> DataFrame:
    """Segments with at least ``min_trips`` in both of the last two months,
    compared on calendar-matched daily rates; empty unless ready."""
    return _candidate_rows(inputs, params).select(*CANDIDATE_COLUMNS)


def _ranked(inputs: EvidenceInputs, params: EvidenceParams, rising: bool) -> DataFrame:
    rows = _candidate_rows(inputs, params)
    rows = rows.filter(F.col("daily_delta") > 0) if rising else rows.filter(F.col("daily_delta") < 0)
    delta = F.col("daily_delta").desc() if rising else F.col("daily_delta").asc()
    order = [delta, F.col("service").asc(), F.col("zone_id").asc(), F.col("time_band").asc(), F.col("weekend").asc()]
    top = rows.orderBy(*order).limit(params.top)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *CANDIDATE_COLUMNS)


def opportunities(inputs: EvidenceInputs, params: EvidenceParams) -> DataFrame:
    """The ``top`` segments with the largest rise in daily trips."""
    return _ranked(inputs, params, rising=True)


def declines(inputs: EvidenceInputs, params: EvidenceParams) -> DataFrame:
    """The ``top`` segments with the largest fall in daily trips."""
    return _ranked(inputs, params, rising=False)


BRIEF_COLUMNS = ["section", "rank", "month", "service", "zone", "day_type", "time_band", "value", "change_pct", "observed_days", "expected_days"]


def brief_facts(inputs: EvidenceInputs, params: EvidenceParams, per_section: int = 3) -> DataFrame:
    """The facts a decision brief cites: the incomplete slices when not ready;
    else the end month's rates and the top rises and falls."""
    end = month_label(F.lit(parse_month(params.end_month)))
    null_s, null_d, null_l = F.lit(None).cast("string"), F.lit(None).cast("double"), F.lit(None).cast("bigint")
    ready = readiness(inputs, params)
    not_ready = ready.select((~F.col("ready")).alias("ready"))

    cov = _coverage_rows(inputs, params).filter(~F.col("complete"))
    incomplete = _gate(cov, not_ready).select(
        F.lit("incomplete").alias("section"),
        F.row_number().over(Window.orderBy("month_index", "service_order")).alias("rank"),
        month_label(F.col("month")).alias("month"),
        "service", null_s.alias("zone"), null_s.alias("day_type"), null_s.alias("time_band"),
        null_d.alias("value"), null_d.alias("change_pct"),
        F.col("observed_days").cast("bigint").alias("observed_days"),
        F.col("expected_days").cast("int").alias("expected_days"),
    )
    mon = _monthly_rows(inputs, params).filter(F.col("month_index") == 3)
    monthly_rows = _gate(mon, ready).select(
        F.lit("monthly").alias("section"),
        F.row_number().over(Window.orderBy("service_order")).alias("rank"),
        end.alias("month"), "service", null_s.alias("zone"), null_s.alias("day_type"), null_s.alias("time_band"),
        F.col("trips_per_day").alias("value"), F.col("daily_change_pct").alias("change_pct"),
        null_l.alias("observed_days"), F.lit(None).cast("int").alias("expected_days"),
    )

    def ranked(df: DataFrame, section: str) -> DataFrame:
        return df.filter(F.col("rank") <= per_section).select(
            F.lit(section).alias("section"), "rank", end.alias("month"), "service", "zone", "day_type", "time_band",
            F.col("daily_delta").alias("value"), "change_pct",
            null_l.alias("observed_days"), F.lit(None).cast("int").alias("expected_days"),
        )

    return (
        incomplete.unionByName(monthly_rows)
        .unionByName(ranked(opportunities(inputs, params), "opportunity"))
        .unionByName(ranked(declines(inputs, params), "decline"))
    )


def latest_month_kpis(inputs: EvidenceInputs, params: EvidenceParams) -> DataFrame:
    """End month's trips over the services, readiness and ranking counts."""
    trips = _monthly_rows(inputs, params).filter(F.col("month_index") == 3).agg(F.sum("trips").cast("bigint").alias("trips"))
    opp = opportunities(inputs, params).agg(F.count("*").alias("opportunities"))
    dec = declines(inputs, params).agg(F.count("*").alias("declines"))
    one = F.lit(1)
    parts = [d.withColumn("_k", one) for d in (trips, readiness(inputs, params), opp, dec)]
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, "_k")
    return out.select(month_label(F.lit(parse_month(params.end_month))).alias("month"), "trips", "ready", "opportunities", "declines")


def catalog(manifest: DataFrame) -> DataFrame:
    """Months and loaded rows available for evidence, with the default end month."""
    per = manifest.groupBy("month", "service").agg(F.sum("loaded_rows").cast("bigint").alias("loaded_rows"))
    latest = F.max("month").over(Window.partitionBy())  # over one row per (month, service)
    return per.select(
        month_label(F.col("month")).alias("month"), "service", "loaded_rows", month_label(latest).alias("default_month")
    )


def evidence_by_borough(inputs: EvidenceInputs, params: EvidenceParams, boroughs=BOROUGHS) -> DataFrame:
    """The monthly section once per borough, with the borough as a column."""
    parts = [
        monthly(inputs, replace(params, borough=b)).select(F.lit(b).alias("borough"), *MONTHLY_COLUMNS)
        for b in boroughs
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def loaded_months(manifest: DataFrame) -> list[dt.date]:
    """Distinct months of the manifest (file metadata, one value per month)."""
    return sorted(r["month"] for r in manifest.select("month").distinct().collect())


def readiness_by_window(inputs: EvidenceInputs, params: EvidenceParams) -> DataFrame:
    """Readiness, complete coverage rows and ranking counts for every end month
    whose three-month window is fully present in the manifest.

    All windows are groups of one plan, so it has the same size for any number of months.
    """
    months = loaded_months(inputs.manifest)
    ends = [m for m in months if {add_months(m, -1), add_months(m, -2)} <= set(months)]
    if not ends:
        schema = "end_month string, ready boolean, complete_rows bigint, opportunities bigint, declines bigint"
        return inputs.cells.sparkSession.createDataFrame([], schema)
    first, last = months[0], ends[-1]
    span = replace(params, end_month=last.strftime("%Y-%m"), months=12 * (last.year - first.year) + last.month - first.month + 1)
    covered = _in_windows(_coverage_rows(inputs, span), ends).groupBy("end").agg(
        F.bool_and("complete").alias("ready"), F.count_if("complete").alias("complete_rows")
    )
    found = _segment_rows(inputs, span, ends).groupBy("end").agg(
        F.count_if(F.col("daily_delta") > 0).alias("rising"), F.count_if(F.col("daily_delta") < 0).alias("falling")
    )

    def ranked(count: str) -> Column:
        return F.when(F.col("ready"), F.least(F.coalesce(count, F.lit(0)), F.lit(params.top))).otherwise(0).cast("bigint")

    return covered.join(found, "end", "left").select(
        month_label(F.col("end")).alias("end_month"), "ready", "complete_rows", ranked("rising").alias("opportunities"), ranked("falling").alias("declines")
    )


SECTIONS = ("coverage", "monthly", "opportunities", "declines")


def sections(inputs: EvidenceInputs, params: EvidenceParams) -> dict[str, DataFrame]:
    return {
        "coverage": coverage(inputs, params),
        "monthly": monthly(inputs, params),
        "opportunities": opportunities(inputs, params),
        "declines": declines(inputs, params),
    }


def as_json_lines(frames: dict[str, DataFrame]) -> DataFrame:
    """(section, row_json): each row as one JSON object, null fields kept."""
    parts = [
        df.select(F.lit(name).alias("section"), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row_json"))
        for name, df in frames.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def evidence_report(inputs: EvidenceInputs, params: EvidenceParams) -> DataFrame:
    """The whole report from one snapshot, one JSON row per fact: scope,
    coverage, monthly, opportunities, declines and warnings."""
    spark = inputs.cells.sparkSession
    scope = spark.createDataFrame(
        [(params.end_month, ",".join(params.services), params.borough, ",".join(m.strftime("%Y-%m") for m in window_months(params)))],
        "end_month string, services string, borough string, window string",
    )
    frames = {"scope": scope, **sections(inputs, params), "warnings": quality_flags(inputs, params)}
    return as_json_lines(frames)


def write_json_lines(frames: dict[str, DataFrame], folder: str) -> None:
    """Write each section's rows as JSON lines below ``folder/section=<name>/``."""
    as_json_lines(frames).write.mode("errorifexists").partitionBy("section").text(folder)


def read_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The exported lines: (section, row_json)."""
    return spark.read.text(folder).select("section", F.col("value").alias("row_json"))
