"""Demand analyses over the trip table.

Every function takes the trips and the zone dimension and returns a DataFrame.
Heavy work is always a partial (map-side) aggregation over trips; windows,
rankings and dimension joins run on the aggregated rows, whose number is
bounded by zones, hours and days, never by the number of trips. The zone
dimension is size-checked where it is built and then broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions import (
    hour_of,
    hour_start,
    iso_weekday,
    mean_minutes,
    month_start,
    pct,
    pickup_date,
    ratio,
    round_half_away as R,
    sum_minutes,
)
from ridelake.operators.zones import zone_names
from ridelake.schema import AIRPORTS, AnomalyParams

PU, DO = "pu_location_id", "do_location_id"



def _tip_base() -> Column:
    """Trips whose tip is recorded: card-paid taxi trips and all for-hire trips."""
    return (F.col("payment_type") == F.lit(1)) | (F.col("service") == F.lit("fhvhv"))


def _overview_aggs() -> list[Column]:
    """Aggregates behind the overview figures.

    Distinct pickup days are counted as the size of the set of dates (bounded
    by the calendar), which keeps a single aggregation pass instead of the
    row expansion Spark uses for a DISTINCT aggregate.
    """
    tip_base = _tip_base()
    return [
        F.count("*").alias("trips"),
        F.sum("total").alias("_revenue"),
        F.avg("trip_miles").alias("_avg_miles"),
        mean_minutes(F.col("duration_min")).alias("_avg_min"),
        F.percentile(F.col("duration_min"), [0.5, 0.9]).alias("_q"),
        F.sum("trip_miles").alias("_miles"),
        sum_minutes(F.col("duration_min")).alias("_minutes"),
        F.size(F.collect_set(pickup_date(F.col("pickup_at")))).cast("bigint").alias("days"),
        F.sum(F.when(tip_base, F.col("tip"))).alias("_tips"),
        F.sum(F.when(tip_base, F.col("fare"))).alias("_tip_fares"),
        F.min(pickup_date(F.col("pickup_at"))).alias("first_day"),
        F.max(pickup_date(F.col("pickup_at"))).alias("last_day"),
    ]


def _overview_figures() -> list[Column]:
    return [
        F.col("trips"),
        R(F.col("_revenue"), 0).alias("revenue"),
        R(F.col("_avg_miles"), 2).alias("avg_miles"),
        R(F.col("_avg_min"), 1).alias("avg_min"),
        R(F.col("_q")[0], 1).alias("median_min"),
        R(F.col("_q")[1], 1).alias("p90_min"),
        R(ratio(F.col("_miles"), F.col("_minutes") / F.lit(60.0)), 1).alias("avg_mph"),
        F.col("days"),
        R(ratio(F.col("trips"), F.col("days")), 0).alias("trips_per_day"),
        R(pct(F.col("_tips"), F.col("_tip_fares")), 1).alias("tip_pct"),
    ]


def overview(trips: DataFrame) -> DataFrame:
    """Key figures of the trips in one row (trips 0 and days 0 when empty)."""
    return trips.agg(*_overview_aggs()).select(*_overview_figures(), "first_day", "last_day")


def monthly_overview(trips: DataFrame) -> DataFrame:
    """The overview figures per (service, source month)."""
    return (
        trips.groupBy("service", F.col("source_month").alias("month"))
        .agg(*_overview_aggs())
        .select("service", "month", *_overview_figures())
    )


def daily(trips: DataFrame) -> DataFrame:
    """Trips per (day, service) and the mean over this and up to six preceding
    rows of the service (days without trips have no row and are not filled)."""
    counts = trips.groupBy(pickup_date(F.col("pickup_at")).alias("day"), "service").agg(
        F.count("*").alias("trips")
    )
    last7 = Window.partitionBy("service").orderBy("day").rowsBetween(-6, Window.currentRow)
    return counts.select("day", "service", "trips", R(F.avg("trips").over(last7), 0).alias("ma7"))


def hourly_counts(trips: DataFrame) -> DataFrame:
    """Trips per clock hour (pickup truncated to the hour), hours with trips only."""
    return trips.groupBy(hour_start(F.col("pickup_at")).alias("hour_start")).agg(F.count("*").alias("trips"))


def heatmap(trips: DataFrame) -> DataFrame:
    """Mean trips per clock hour for each ISO weekday and hour of day."""
    return (
        hourly_counts(trips)
        .groupBy(iso_weekday(F.col("hour_start")).alias("dow"), hour_of(F.col("hour_start")).alias("hour"))
        .agg(R(F.avg("trips"), 0).alias("avg_trips"))
    )


def top_zones(trips: DataFrame, zones: DataFrame, top: int = 15) -> DataFrame:
    """The busiest pickup zones by name with share of all matched trips.

    Trips are first reduced to one row per pickup id; only those rows meet the
    dimension, then rows of equal (zone, borough) names merge.
    """
    per_id = trips.groupBy(PU).agg(
        F.count("*").alias("n"),
        F.sum("total").alias("s_total"),
        F.count("total").alias("c_total"),
        F.sum("trip_miles").alias("s_miles"),
        F.count("trip_miles").alias("c_miles"),
    )
    z = zone_names(zones, "pu")
    named = (
        per_id.join(z, per_id[PU] == z["pu_id"])
        .groupBy(F.col("pu_zone").alias("zone"), F.col("pu_borough").alias("borough"))
        .agg(
            F.sum("n").alias("trips"),
            F.sum("s_total").alias("s_total"),
            F.sum("c_total").alias("c_total"),
            F.sum("s_miles").alias("s_miles"),
            F.sum("c_miles").alias("c_miles"),
        )
    )
    everything = Window.partitionBy()  # over at most one row per zone name
    return (
        named.select(
            "zone",
            "borough",
            "trips",
            R(pct(F.col("trips"), F.sum("trips").over(everything)), 2).alias("share_pct"),
            R(ratio(F.col("s_total"), F.col("c_total")), 2).alias("avg_total"),
            R(ratio(F.col("s_miles"), F.col("c_miles")), 2).alias("avg_miles"),
        )
        .orderBy(F.col("trips").desc(), F.col("zone").asc_nulls_last(), F.col("borough").asc_nulls_last())
        .limit(top)
    )


def pair_counts(trips: DataFrame) -> DataFrame:
    """Trips per (pickup id, dropoff id)."""
    return trips.groupBy(PU, DO).agg(F.count("*").alias("trips"))


def od_pairs(trips: DataFrame, zones: DataFrame, top: int = 20) -> DataFrame:
    """The busiest origin-destination id pairs (origin <> destination), with an
    exact median duration.

    Two passes: a cheap count per pair ranks the pairs, then only trips of the
    ``top`` pairs (a broadcast of ``top`` rows) feed the exact median.
    """
    moving = trips.filter(F.col(PU) != F.col(DO))
    best = (
        pair_counts(moving)
        .orderBy(F.col("trips").desc(), F.col(PU).asc(), F.col(DO).asc())
        .limit(top)
        .select(PU, DO)
    )
    detail = (
        moving.join(F.broadcast(best), [PU, DO])
        .groupBy(PU, DO)
        .agg(
            F.count("*").alias("trips"),
            F.percentile(F.col("duration_min"), 0.5).alias("_median"),
            F.avg("trip_miles").alias("_avg_miles"),
            F.sum("trip_miles").alias("_miles"),
            sum_minutes(F.col("duration_min")).alias("_minutes"),
            F.avg("total").alias("_avg_total"),
        )
    )
    o, d = zone_names(zones, "o"), zone_names(zones, "d")
    return (
        detail.join(o, detail[PU] == o["o_id"])
        .join(d, detail[DO] == d["d_id"])
        .orderBy(F.col("trips").desc(), F.col(PU).asc(), F.col(DO).asc())
        .select(
            F.col("o_zone").alias("origin"),
            F.col("d_zone").alias("destination"),
            "trips",
            R(F.col("_median"), 1).alias("median_min"),
            R(F.col("_avg_miles"), 2).alias("avg_miles"),
            R(ratio(F.col("_miles"), F.col("_minutes") / F.lit(60.0)), 1).alias("mph"),
            R(F.col("_avg_total"), 2).alias("avg_total"),
        )
    )


def od_matrix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Every (pickup id, dropoff id) with trips, mean distance and total, and
    the zone names of both ids (null where the dimension has no row)."""
    per_pair = trips.groupBy(PU, DO).agg(
        F.count("*").alias("trips"),
        F.avg("trip_miles").alias("_avg_miles"),
        F.avg("total").alias("_avg_total"),
    )
    o, d = zone_names(zones, "o"), zone_names(zones, "d")
    return (
        per_pair.join(o, per_pair[PU] == o["o_id"], "left")
        .join(d, per_pair[DO] == d["d_id"], "left")
        .select(
            PU,
            DO,
            F.col("o_zone").alias("origin"),
            F.col("d_zone").alias("destination"),
            "trips",
            R(F.col("_avg_miles"), 2).alias("avg_miles"),
            R(F.col("_avg_total"), 2).alias("avg_total"),
        )
    )


UNKNOWN_BOROUGHS = ("Unknown", "N/A")


def borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips between pickup and dropoff boroughs, known boroughs only."""
    pairs = pair_counts(trips)
    o, d = zone_names(zones, "o"), zone_names(zones, "d")

    def known(c: str):
        return F.col(c).isNotNull() & ~F.col(c).isin(*UNKNOWN_BOROUGHS)

    return (
        pairs.join(o, pairs[PU] == o["o_id"])
        .join(d, pairs[DO] == d["d_id"])
        .filter(known("o_borough") & known("d_borough"))
        .groupBy(F.col("o_borough").alias("source"), F.col("d_borough").alias("target"))
        .agg(F.sum("trips").cast("bigint").alias("trips"))
    )


def market_share(trips: DataFrame) -> DataFrame:
    """Trips per (pickup month, company) and the company's share of the month."""
    counts = trips.groupBy(month_start(F.col("pickup_at")).alias("month"), "company").agg(
        F.count("*").alias("trips")
    )
    in_month = Window.partitionBy("month")
    return counts.select(
        "month", "company", "trips", R(pct(F.col("trips"), F.sum("trips").over(in_month)), 2).alias("share_pct")
    )


def airports(trips: DataFrame, airports: dict[str, int] = AIRPORTS) -> DataFrame:
    """Hourly legs from and to each airport; a trip between two airports gives
    one leg on each side. One scan: trips touching an airport are expanded into
    their legs."""
    ids = sorted(set(airports.values()))
    legs = F.array(
        *[
            F.when(F.col(side) == F.lit(zone_id), F.struct(F.lit(name).alias("airport"), F.lit(direction).alias("direction")))
            for name, zone_id in airports.items()
            for side, direction in ((PU, "from_airport"), (DO, "to_airport"))
        ]
    )
    return (
        trips.filter(F.col(PU).isin(*ids) | F.col(DO).isin(*ids))
        .select(F.explode(F.filter(legs, lambda x: x.isNotNull())).alias("leg"), "pickup_at", "total", "duration_min")
        .groupBy(F.col("leg.airport").alias("airport"), F.col("leg.direction").alias("direction"),
                 hour_of(F.col("pickup_at")).alias("hour"))
        .agg(
            F.count("*").alias("trips"),
            R(F.avg("total"), 2).alias("avg_total"),
            R(mean_minutes(F.col("duration_min")), 1).alias("avg_min"),
        )
    )


def day_type(ts: Column) -> Column:
    return F.when(iso_weekday(ts) <= F.lit(5), F.lit("weekday")).otherwise(F.lit("weekend"))


def speed_by_hour(trips: DataFrame) -> DataFrame:
    """Mean speed and duration per hour of day and weekday/weekend."""
    return (
        trips.filter((F.col("trip_miles") > F.lit(0.0)) & (F.col("duration_min") >= F.lit(1.0)))
        .groupBy(hour_of(F.col("pickup_at")).alias("hour"), day_type(F.col("pickup_at")).alias("day_type"))
        .agg(
            R(ratio(F.sum("trip_miles"), sum_minutes(F.col("duration_min")) / F.lit(60.0)), 2).alias("mph"),
            R(mean_minutes(F.col("duration_min")), 1).alias("avg_min"),
        )
    )


def distance_hist(trips: DataFrame, cap: int = 30) -> DataFrame:
    """Trips per whole-mile bin and service; ``cap`` pools everything beyond."""
    miles = F.least(F.floor(F.col("trip_miles")), F.lit(cap)).cast("int")
    return (
        trips.filter(F.col("trip_miles").isNotNull())
        .groupBy(miles.alias("miles"), "service")
        .agg(F.count("*").alias("trips"))
    )


def economics(trips: DataFrame) -> DataFrame:
    """Fares, tips, driver pay, waits, congestion-fee and shared-ride rates per company."""
    tip_base = _tip_base()
    return trips.groupBy("company").agg(
        F.count("*").alias("trips"),
        R(F.avg("fare"), 2).alias("avg_fare"),
        R(ratio(F.sum("fare"), F.sum("trip_miles")), 2).alias("fare_per_mile"),
        R(ratio(F.sum("fare"), sum_minutes(F.col("duration_min"))), 2).alias("fare_per_min"),
        R(pct(F.sum(F.when(tip_base, F.col("tip"))), F.sum(F.when(tip_base, F.col("fare")))), 1).alias("tip_pct"),
        R(pct(F.sum("driver_pay"), F.sum("fare")), 1).alias("driver_pay_pct"),
        R(mean_minutes(F.col("wait_min")), 1).alias("avg_wait_min"),
        R(F.percentile(F.col("wait_min"), 0.9), 1).alias("p90_wait_min"),
        R(pct(F.count_if(F.col("cbd_fee") > F.lit(0.0)), F.count("cbd_fee")), 1).alias("cbd_fee_pct"),
        R(pct(F.count_if("shared"), F.count("shared")), 2).alias("shared_pct"),
    )


def fhv_waits(trips: DataFrame, max_wait: float = 60.0) -> DataFrame:
    return trips.filter(
        (F.col("service") == F.lit("fhvhv")) & F.col("wait_min").between(F.lit(0.0), F.lit(float(max_wait)))
    )


def wait_times(trips: DataFrame) -> DataFrame:
    """Exact median and 90th-percentile wait (0..60 min, for-hire trips) per hour and company."""
    return (
        fhv_waits(trips)
        .groupBy(hour_of(F.col("pickup_at")).alias("hour"), "company")
        .agg(F.percentile(F.col("wait_min"), [0.5, 0.9]).alias("_q"), F.count("*").alias("trips"))
        .select("hour", "company", R(F.col("_q")[0], 2).alias("p50_wait"), R(F.col("_q")[1], 2).alias("p90_wait"), "trips")
    )


def zone_hour_counts(trips: DataFrame) -> DataFrame:
    """Pickups per zone and clock hour (hours with trips only), with ISO weekday."""
    return (
        trips.groupBy(PU, hour_start(F.col("pickup_at")).alias("hour_start"))
        .agg(F.count("*").alias("trips"))
        .withColumn("dow", iso_weekday(F.col("hour_start")))
    )


def anomaly_scores(counts: DataFrame, params: AnomalyParams = AnomalyParams()) -> DataFrame:
    """Leave-one-out z-scores of zone-hour counts.

    ``counts`` has (pu_location_id, hour_start, trips). A slot is (zone, ISO
    weekday, hour of day); each hour is compared with the mean and deviation
    of the other hours of its slot, computed from the slot's sums of n and n^2
    (no self join). Only slots with at least ``min_slots`` hours are scored.
    """
    slot = Window.partitionBy(PU, "dow", "hod")
    n = F.col("trips").cast("double")
    k = F.col("k")
    others = k - F.lit(1)
    base = (
        counts.withColumn("dow", iso_weekday(F.col("hour_start")))
        .withColumn("hod", hour_of(F.col("hour_start")))
        .withColumn("k", F.count("*").over(slot))
        .withColumn("s1", F.sum(n).over(slot))
        .withColumn("s2", F.sum(n * n).over(slot))
        .filter(k >= F.lit(max(int(params.min_slots), 3)))
    )
    s1_rest = F.col("s1") - n
    # try_divide: a zero divisor gives null, never an error, whatever order
    # the optimizer evaluates the slot filter and these expressions in.
    mu = F.try_divide(s1_rest, others)
    var = F.try_divide(F.col("s2") - n * n - F.try_divide(s1_rest * s1_rest, others), k - F.lit(2))
    scored = base.withColumn("mu", mu).withColumn("sd", F.sqrt(F.greatest(var, F.lit(0.0))))
    return (
        scored.filter((F.col("mu") >= F.lit(float(params.min_expected))) & (F.col("sd") > F.lit(0.0)))
        .withColumn("z", F.try_divide(n - F.col("mu"), F.col("sd")))
        .select(PU, "hour_start", "trips", "mu", "sd", "z")
    )


def anomalies(trips: DataFrame, zones: DataFrame, params: AnomalyParams = AnomalyParams()) -> DataFrame:
    """Zone-hours whose pickups far exceed the leave-one-out baseline: the
    highest-z hour per zone, at most ``per_day`` per calendar day, the
    ``limit`` highest overall."""
    counts = trips.groupBy(PU, hour_start(F.col("pickup_at")).alias("hour_start")).agg(F.count("*").alias("trips"))
    scored = anomaly_scores(counts, params)
    per_zone = Window.partitionBy(PU).orderBy(F.col("z").desc(), F.col("hour_start").asc())
    best = scored.withColumn("_r", F.row_number().over(per_zone)).filter(F.col("_r") == 1).drop("_r")
    z = zone_names(zones, "z")
    named = best.join(z, best[PU] == z["z_id"])
    per_day = Window.partitionBy(F.col("hour_start").cast("date")).orderBy(F.col("z").desc(), F.col(PU).asc())
    return (
        named.withColumn("_r", F.row_number().over(per_day))
        .filter(F.col("_r") <= F.lit(int(params.per_day)))
        .orderBy(F.col("z").desc(), F.col("hour_start").asc(), F.col(PU).asc())
        .limit(int(params.limit))
        .select(
            F.col("hour_start").alias("hour"),
            F.col("z_zone").alias("zone"),
            F.col("z_borough").alias("borough"),
            "trips",
            R(F.col("mu"), 1).alias("expected"),
            R(F.try_divide(F.col("trips").cast("double"), F.col("mu")), 1).alias("ratio"),
            R(F.col("z"), 1).alias("z_score"),
        )
    )
