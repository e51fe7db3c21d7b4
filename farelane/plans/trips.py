"""Taxi trip analytics: enrichment, cleaning, profiles, counts and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions import payment_label, ratio, weekday_name, weekday_order
from farelane.operators.cleaning import DEFAULT_END, DEFAULT_START, clean_trips
from farelane.operators.relational import (
    column_profile,
    ranked_top_k,
    ranked_top_k_per_group,
)
from farelane.session import new_work_dir
from farelane.sources.files import stream_trip_csv
from farelane.sources.tables import read_table
from farelane.streaming.runner import StreamPaths, drain_updates

TRIP_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
]

# ----------------------------------------------------------------- operators


def enrich_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips with pickup/drop-off dates, hours and zone names from the lookup.

    The lookup is joined twice (pickup and drop-off role) as a left join, so
    unmatched trips keep a null name and an id listed n times repeats the trip
    n times. Spark broadcasts it if it is small.
    """
    z = zones.select("LocationID", "Zone")
    pu = z.select(F.col("LocationID").alias("_pu_id"), F.col("Zone").alias("pickup_zone"))
    do = z.select(F.col("LocationID").alias("_do_id"), F.col("Zone").alias("dropoff_zone"))
    joined = trips.join(pu, trips.PULocationID == pu._pu_id, "left").join(
        do, trips.DOLocationID == do._do_id, "left"
    )
    return joined.select(
        F.col("VendorID").alias("vendor_id"),
        F.to_date("tpep_pickup_datetime").alias("pickup_date"),
        F.to_date("tpep_dropoff_datetime").alias("dropoff_date"),
        F.hour("tpep_pickup_datetime").alias("pickup_time"),
        F.hour("tpep_dropoff_datetime").alias("dropoff_time"),
        F.col("tpep_pickup_datetime").alias("pickup_datetime"),
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "tolls_amount",
        "total_amount",
        "payment_type",
        "pickup_zone",
        "dropoff_zone",
    )


def daily_counts(trips: DataFrame) -> DataFrame:
    """Trips per pickup date (UTC); days without trips are absent."""
    return trips.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def weekday_medians(daily: DataFrame) -> DataFrame:
    """Exact median of daily counts per weekday, Sunday first.

    The daily counts are a small pre-aggregate (one row per date), so the
    exact ``median`` runs over at most a few hundred values per weekday.
    """
    return (
        daily.groupBy(
            weekday_order("pickup_date").alias("dow_order"),
            weekday_name("pickup_date").alias("day_of_week"),
        )
        .agg(
            F.median(F.col("trips").cast("double")).alias("median_trips"),
            F.count(F.lit(1)).alias("days"),
        )
        .orderBy("dow_order")
    )


def monthly_counts(trips: DataFrame) -> DataFrame:
    """Trips per pickup month (UTC), each month as its first instant."""
    return (
        trips.groupBy(F.date_trunc("month", "tpep_pickup_datetime").alias("month"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy("month")
    )


def zone_borough(zones: DataFrame) -> DataFrame:
    """One borough per location id: the alphabetically first if listed twice."""
    return zones.groupBy("LocationID").agg(F.min("Borough").alias("Borough"))


# ------------------------------------------------------------------- queries


def trip_zone_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Enriched trips, stored once; the view ``trips_enriched`` reads the stored table."""
    out = enrich_trips(read_table(spark, root, "trips"), read_table(spark, root, "zones"))
    path = new_work_dir(spark, "trips_enriched")
    out.write.parquet(path)
    spark.sql(f"CREATE OR REPLACE VIEW trips_enriched AS SELECT * FROM parquet.`{path}`")
    return spark.read.parquet(path)


def trip_cleaning(
    spark: SparkSession,
    root: str,
    profile: str = "analysis",
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """Cleaned trips, written to a table below the checkpoint root and read back."""
    cleaned = clean_trips(read_table(spark, root, "trips"), profile, start, end)
    path = new_work_dir(spark, f"trips_clean_{profile}")
    cleaned.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def trip_data_profile(spark: SparkSession, root: str, cutoff: str = "2020-12-31") -> DataFrame:
    """Statistics of total, distance and passengers, and how many pickups precede ``cutoff``."""
    early = F.count_if(F.to_date("tpep_pickup_datetime") < F.to_date(F.lit(cutoff)))
    return column_profile(
        read_table(spark, root, "trips"),
        ["total_amount", "trip_distance", "passenger_count"],
        extra={"early_pickups": early},
    )


def monthly_trip_counts(spark: SparkSession, root: str, profile: str | None = None) -> DataFrame:
    """Trips per pickup month over raw trips, or over one cleaning profile's trips."""
    trips = read_table(spark, root, "trips")
    if profile is not None:
        trips = clean_trips(trips, profile)
    return monthly_counts(trips)


def daily_trip_counts(spark: SparkSession, root: str) -> DataFrame:
    """Analysis-cleaned trips per pickup date."""
    return daily_counts(clean_trips(read_table(spark, root, "trips"))).orderBy("pickup_date")


def weekday_median_daily_trips(spark: SparkSession, root: str) -> DataFrame:
    """Median daily trips per weekday, Sunday first: the headline view of weekly demand."""
    return weekday_medians(daily_counts(clean_trips(read_table(spark, root, "trips"))))


def fare_stats_by_payment(spark: SparkSession, root: str) -> DataFrame:
    """Per payment code: trips, mean and sample deviation of the fare, and its label.

    Statistics are computed on the integer code (partial aggregation before
    the shuffle) and the label is attached to the few result rows.
    """
    stats = (
        clean_trips(read_table(spark, root, "trips"))
        .groupBy("payment_type")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("fare_amount").alias("mean_fare_amount"),
            F.stddev_samp("fare_amount").alias("stddev_fare_amount"),
        )
    )
    return stats.select(
        "payment_type",
        payment_label("payment_type").alias("payment_label"),
        "trips",
        "mean_fare_amount",
        "stddev_fare_amount",
    )


def price_per_passenger(spark: SparkSession, root: str, minimum: float | None = None) -> DataFrame:
    """Total over passengers per trip (null for 0 or null passengers), optionally at least ``minimum``."""
    trips = read_table(spark, root, "trips").select(
        "tpep_pickup_datetime",
        "PULocationID",
        "passenger_count",
        "total_amount",
        ratio("total_amount", "passenger_count").alias("price_per_passenger"),
    )
    if minimum is not None:
        trips = trips.where(F.col("price_per_passenger") >= minimum)
    return trips


def borough_flow_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Trips, revenue and mean distance between pickup and drop-off boroughs of cleaned trips."""
    trips = clean_trips(read_table(spark, root, "trips"))
    boroughs = zone_borough(read_table(spark, root, "zones"))
    pu = boroughs.select(F.col("LocationID").alias("_pu"), F.col("Borough").alias("pickup_borough"))
    do = boroughs.select(F.col("LocationID").alias("_do"), F.col("Borough").alias("dropoff_borough"))
    return (
        trips.join(pu, trips.PULocationID == pu._pu, "left")
        .join(do, trips.DOLocationID == do._do, "left")
        .groupBy("pickup_borough", "dropoff_borough")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("total_amount").alias("total_revenue"),
            F.avg("trip_distance").alias("mean_distance"),
        )
    )


def busiest_pickup_zones(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k pickup locations with most trips, ranked (ties by smaller id)."""
    counts = (
        read_table(spark, root, "trips")
        .groupBy("PULocationID")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    top = ranked_top_k(counts, [F.col("trips").desc(), F.col("PULocationID").asc()], k)
    return top.select("rank", "PULocationID", "trips")


def zone_hourly_trip_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned trips and mean total per pickup location and hour, for demand planning."""
    return (
        clean_trips(read_table(spark, root, "trips"))
        .groupBy("PULocationID", F.hour("tpep_pickup_datetime").alias("pickup_hour"))
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("total_amount").alias("mean_total"))
    )


def zone_fare_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate fare quantiles per pickup location.

    ``percentile_approx`` keeps a mergeable sketch per group, so the work is
    partially aggregated before the shuffle and a hot location never needs
    all its rows in one place; rank error is at most 1/accuracy of the rows.
    """
    q = F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        clean_trips(read_table(spark, root, "trips"))
        .groupBy("PULocationID")
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
        .select(
            "PULocationID",
            "trips",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def trip_filtered_join(
    spark: SparkSession, root: str, min_distance: float = 10.0, service_zone: str = "Airports"
) -> DataFrame:
    """Trips of at least ``min_distance`` joined to pickup zones of one service type.

    Both filters are written after the join; the optimizer pushes each to its
    side's scan, which is the same plan as filtering first.
    """
    trips = read_table(spark, root, "trips")
    zones = read_table(spark, root, "zones")
    joined = trips.join(zones, trips.PULocationID == zones.LocationID, "inner")
    return joined.where(
        (F.col("trip_distance") >= min_distance) & (F.col("service_zone") == service_zone)
    ).select("tpep_pickup_datetime", "PULocationID", "trip_distance", "Zone", "service_zone")


def distinct_trip_codes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (vendor, rate code, payment type) combinations, null counting as a value."""
    return read_table(spark, root, "trips").select("VendorID", "RatecodeID", "payment_type").distinct()


PREVIEW_ORDER = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "total_amount"]


def first_trips_preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first n trips by pickup time; remaining columns break ties so reruns agree."""
    rest = [c for c in TRIP_COLUMNS if c not in PREVIEW_ORDER]
    order = [F.col(c).asc_nulls_first() for c in PREVIEW_ORDER + rest]
    top = ranked_top_k(read_table(spark, root, "trips"), order, n)
    return top.select("rank", *TRIP_COLUMNS)


def trip_sample(
    spark: SparkSession,
    root: str,
    fraction: float = 0.1,
    with_replacement: bool = False,
    seed: int = 42,
) -> DataFrame:
    """A seeded Bernoulli (or with-replacement) sample of trips for cheap tuning and inspection."""
    return read_table(spark, root, "trips").sample(with_replacement, fraction, seed)


def trip_duration_by_zone(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Trip duration per pickup location and hour over cleaned trips, for dispatch planning.

    Only trips whose drop-off follows the pickup count. Minutes are averaged
    exactly; the median and 90th percentile come from mergeable sketches, so
    a hot location never gathers its rows in one task.
    """
    minutes = (F.unix_micros("tpep_dropoff_datetime") - F.unix_micros("tpep_pickup_datetime")) / F.lit(60e6)
    trips = clean_trips(read_table(spark, root, "trips")).where(
        F.col("tpep_dropoff_datetime") > F.col("tpep_pickup_datetime")
    )
    q = F.percentile_approx(minutes, [0.5, 0.9], accuracy)
    return (
        trips.groupBy("PULocationID", F.hour("tpep_pickup_datetime").alias("pickup_hour"))
        .agg(F.count(F.lit(1)).alias("trips"), F.avg(minutes).alias("mean_minutes"), q.alias("q"))
        .select(
            "PULocationID", "pickup_hour", "trips", "mean_minutes",
            F.col("q")[0].alias("p50_minutes"), F.col("q")[1].alias("p90_minutes"),
        )
    )


def tip_rate_by_payment_borough(spark: SparkSession, root: str) -> DataFrame:
    """Tips as a share of the fare per payment label and pickup borough, over cleaned trips.

    Only trips with a positive fare count. Shows where and how tips are
    recorded (cash tips, for example, are not).
    """
    trips = clean_trips(read_table(spark, root, "trips")).where(F.col("fare_amount") > 0)
    boroughs = zone_borough(read_table(spark, root, "zones"))
    joined = trips.join(boroughs, trips.PULocationID == boroughs.LocationID, "left")
    return joined.groupBy("payment_type", F.col("Borough").alias("pickup_borough")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(F.col("tip_amount") / F.col("fare_amount")).alias("mean_tip_rate"),
        F.count_if(F.col("tip_amount") > 0).alias("tipped_trips"),
    ).select(
        "payment_type", payment_label("payment_type").alias("payment_label"), "pickup_borough",
        "trips", "tipped_trips", "mean_tip_rate",
    )


def zone_pair_top_routes(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k busiest (pickup, drop-off) location pairs of each pickup month, with revenue.

    Pair counts are aggregated first (partial aggregation keeps hot pairs
    cheap); the ranking window then runs per month over at most one row per
    location pair.
    """
    pairs = (
        clean_trips(read_table(spark, root, "trips"))
        .groupBy(
            F.date_trunc("month", "tpep_pickup_datetime").alias("month"), "PULocationID", "DOLocationID"
        )
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
    )
    ranked = ranked_top_k_per_group(
        pairs,
        ["month"],
        [F.col("trips").desc(), F.col("PULocationID").asc(), F.col("DOLocationID").asc()],
        k,
    )
    return ranked.select("month", "rank", "PULocationID", "DOLocationID", "trips", "revenue")


def csv_stream_monthly_counts(spark: SparkSession, source: str, folder: str, max_files: int | None = 2) -> DataFrame:
    """Trips per month over trip CSV files arriving in ``source``, as a resumable stream.

    The file source records which files it has read in the checkpoint, so a
    restarted job picks up only new files; counts are kept in the
    aggregation state and emitted as updates.
    """
    paths = StreamPaths.under(folder)
    counts = (
        stream_trip_csv(spark, source, header=True, max_files=max_files)
        .groupBy(F.date_trunc("month", "tpep_pickup_datetime").alias("month"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    return drain_updates(counts, paths, ["month"]).select("month", "trips")



FORECAST_HOURS = 7 * 24
#: Weeks before the forecast whose hours are averaged.
FORECAST_WEEKS = 8


def hourly_demand_forecast(trips: DataFrame, start: str, weeks: int = FORECAST_WEEKS) -> DataFrame:
    """Trips expected per pickup location and hour of the week from ``start`` on, and how many there were.

    An hour's forecast is the mean of the same hour of the week over the last
    ``weeks`` weeks, or as many as there are. Trips are counted before they are
    shuffled; after that a location has one row per hour of the week.
    """
    begin = F.to_timestamp(F.lit(start))
    hours = F.floor((F.unix_timestamp("tpep_pickup_datetime") - F.unix_timestamp(begin)) / 3600)
    week = F.floor(F.col("hours") / FORECAST_HOURS)  # -1 is the week before the forecast, 0 the forecast's own
    counts = (
        trips.select("PULocationID", hours.alias("hours"))
        .where(F.col("hours") < FORECAST_HOURS)
        .groupBy("PULocationID", F.pmod("hours", F.lit(FORECAST_HOURS)).alias("slot"))
        .agg(
            F.count_if(week.between(-weeks, -1)).alias("recent"),
            F.count_if(week == 0).alias("actual"),
            F.min(F.when(week < 0, week)).alias("oldest"),
        )
        .checkpoint()  # small, and used twice
    )
    span = counts.agg(F.least(F.lit(weeks), -F.min("oldest")).alias("span"))  # one row
    slot = F.struct("recent", "actual")
    places = counts.groupBy("PULocationID").agg(  # an entry per hour of the week at most
        F.map_from_entries(F.collect_list(F.struct("slot", slot))).alias("slots"), F.min("oldest").alias("oldest")
    )
    every_hour = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(FORECAST_HOURS - 1).cast("bigint"))).alias("slot")
    grid = places.where("oldest is not null").crossJoin(F.broadcast(span)).select("PULocationID", "slots", "span", every_hour)
    found = F.try_element_at("slots", F.col("slot"))
    return grid.select(
        "PULocationID",
        F.timestamp_seconds(F.unix_timestamp(begin) + F.col("slot") * 3600).alias("hour"),
        (F.coalesce(found["recent"], F.lit(0)) / F.col("span")).alias("predicted"),
        F.coalesce(found["actual"], F.lit(0)).alias("actual"),
    )


def zone_demand_forecast(spark: SparkSession, root: str, start: str = "2021-07-25") -> DataFrame:
    """Hourly trips per pickup location for the week from ``start`` on, forecast from the weeks before."""
    return hourly_demand_forecast(clean_trips(read_table(spark, root, "trips")), start)


# ------------------------------------------------------------- oracle SQL
# DuckDB statements over views named after the tables. Instants are turned
# into UTC wall-clock time with timezone('UTC', ...) before any date part.

_ANALYSIS_CLEAN = """
    total_amount > 0 AND total_amount < 5000 AND trip_distance < 100 AND passenger_count < 4
    AND timezone('UTC', tpep_pickup_datetime) >= TIMESTAMP '2021-01-01'
    AND timezone('UTC', tpep_pickup_datetime) < TIMESTAMP '2021-08-01'
"""

WEEKDAY_MEDIAN_DAILY_TRIPS_SQL = f"""
WITH daily AS (
  SELECT CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) AS d, count(*) AS n
  FROM trips WHERE {_ANALYSIS_CLEAN} GROUP BY 1
)
SELECT CAST(dayofweek(d) AS INTEGER) AS dow_order, dayname(d) AS day_of_week,
       CAST(median(n) AS DOUBLE) AS median_trips, count(*) AS days
FROM daily GROUP BY 1, 2 ORDER BY 1
"""

DAILY_TRIP_COUNTS_SQL = f"""
SELECT CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) AS pickup_date, count(*) AS trips
FROM trips WHERE {_ANALYSIS_CLEAN} GROUP BY 1 ORDER BY 1
"""

MONTHLY_TRIP_COUNTS_SQL = """
SELECT timezone('UTC', date_trunc('month', timezone('UTC', tpep_pickup_datetime))) AS month,
       count(*) AS trips
FROM trips GROUP BY 1 ORDER BY 1
"""

TRIP_ZONE_ENRICHMENT_SQL = """
SELECT t.VendorID AS vendor_id,
       CAST(timezone('UTC', t.tpep_pickup_datetime) AS DATE) AS pickup_date,
       CAST(timezone('UTC', t.tpep_dropoff_datetime) AS DATE) AS dropoff_date,
       CAST(hour(timezone('UTC', t.tpep_pickup_datetime)) AS INTEGER) AS pickup_time,
       CAST(hour(timezone('UTC', t.tpep_dropoff_datetime)) AS INTEGER) AS dropoff_time,
       t.tpep_pickup_datetime AS pickup_datetime,
       t.passenger_count, t.trip_distance, t.fare_amount, t.tip_amount, t.tolls_amount,
       t.total_amount, t.payment_type,
       pu.Zone AS pickup_zone, dz.Zone AS dropoff_zone
FROM trips t
LEFT JOIN zones pu ON t.PULocationID = pu.LocationID
LEFT JOIN zones dz ON t.DOLocationID = dz.LocationID
"""

TRIP_CLEANING_SQL = f"""
SELECT * FROM trips WHERE {_ANALYSIS_CLEAN}
"""

TRIP_DATA_PROFILE_SQL = """
WITH early AS (
  SELECT count(*) FILTER (WHERE CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) < DATE '2020-12-31')
         AS early_pickups
  FROM trips
), stats AS (
  SELECT 'total_amount' AS column_name, count(total_amount) AS non_null_count,
         avg(total_amount) AS mean, stddev_samp(total_amount) AS stddev,
         CAST(min(total_amount) AS DOUBLE) AS min_value, CAST(max(total_amount) AS DOUBLE) AS max_value
  FROM trips
  UNION ALL
  SELECT 'trip_distance', count(trip_distance), avg(trip_distance), stddev_samp(trip_distance),
         CAST(min(trip_distance) AS DOUBLE), CAST(max(trip_distance) AS DOUBLE)
  FROM trips
  UNION ALL
  SELECT 'passenger_count', count(passenger_count), avg(CAST(passenger_count AS DOUBLE)),
         stddev_samp(CAST(passenger_count AS DOUBLE)),
         CAST(min(passenger_count) AS DOUBLE), CAST(max(passenger_count) AS DOUBLE)
  FROM trips
)
SELECT stats.*, early.early_pickups FROM stats CROSS JOIN early
"""

FARE_STATS_BY_PAYMENT_SQL = f"""
SELECT payment_type,
       CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge'
            WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided Trip' END AS payment_label,
       count(*) AS trips, avg(fare_amount) AS mean_fare_amount,
       stddev_samp(fare_amount) AS stddev_fare_amount
FROM trips WHERE {_ANALYSIS_CLEAN} GROUP BY payment_type
"""

PRICE_PER_PASSENGER_SQL = """
SELECT tpep_pickup_datetime, PULocationID, passenger_count, total_amount,
       CASE WHEN passenger_count = 0 THEN NULL
            ELSE total_amount / CAST(passenger_count AS DOUBLE) END AS price_per_passenger
FROM trips
"""

BOROUGH_FLOW_REVENUE_SQL = f"""
WITH b AS (SELECT LocationID, min(Borough) AS Borough FROM zones GROUP BY LocationID)
SELECT pu.Borough AS pickup_borough, dz.Borough AS dropoff_borough,
       count(*) AS trips, sum(total_amount) AS total_revenue, avg(trip_distance) AS mean_distance
FROM trips t
LEFT JOIN b pu ON t.PULocationID = pu.LocationID
LEFT JOIN b dz ON t.DOLocationID = dz.LocationID
WHERE {_ANALYSIS_CLEAN}
GROUP BY 1, 2
"""

BUSIEST_PICKUP_ZONES_SQL = """
WITH c AS (SELECT PULocationID, count(*) AS trips FROM trips GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY trips DESC, PULocationID) AS INTEGER) AS rank,
       PULocationID, trips
FROM c ORDER BY trips DESC, PULocationID LIMIT 10
"""

ZONE_HOURLY_TRIP_COUNTS_SQL = f"""
SELECT PULocationID, CAST(hour(timezone('UTC', tpep_pickup_datetime)) AS INTEGER) AS pickup_hour,
       count(*) AS trips, avg(total_amount) AS mean_total
FROM trips WHERE {_ANALYSIS_CLEAN} GROUP BY 1, 2
"""

TRIP_FILTERED_JOIN_SQL = """
SELECT t.tpep_pickup_datetime, t.PULocationID, t.trip_distance, z.Zone, z.service_zone
FROM trips t JOIN zones z ON t.PULocationID = z.LocationID
WHERE t.trip_distance >= 10 AND z.service_zone = 'Airports'
"""

TIP_RATE_BY_PAYMENT_BOROUGH_SQL = f"""
WITH b AS (SELECT LocationID, min(Borough) AS Borough FROM zones GROUP BY LocationID)
SELECT t.payment_type,
       CASE t.payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge'
            WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided Trip' END AS payment_label,
       b.Borough AS pickup_borough, count(*) AS trips,
       count(*) FILTER (WHERE t.tip_amount > 0) AS tipped_trips,
       avg(t.tip_amount / t.fare_amount) AS mean_tip_rate
FROM trips t LEFT JOIN b ON t.PULocationID = b.LocationID
WHERE {_ANALYSIS_CLEAN} AND t.fare_amount > 0
GROUP BY t.payment_type, b.Borough
"""

ZONE_PAIR_TOP_ROUTES_SQL = f"""
WITH p AS (
  SELECT timezone('UTC', date_trunc('month', timezone('UTC', tpep_pickup_datetime))) AS month,
         PULocationID, DOLocationID, count(*) AS trips, sum(total_amount) AS revenue
  FROM trips WHERE {_ANALYSIS_CLEAN} GROUP BY 1, 2, 3
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY trips DESC, PULocationID, DOLocationID)
                 AS INTEGER) AS rank
  FROM p
)
SELECT month, rank, PULocationID, DOLocationID, trips, revenue FROM r WHERE rank <= 10
"""

FIRST_TRIPS_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY tpep_pickup_datetime NULLS FIRST, tpep_dropoff_datetime NULLS FIRST,
         PULocationID NULLS FIRST, DOLocationID NULLS FIRST, total_amount NULLS FIRST, VendorID NULLS FIRST,
         passenger_count NULLS FIRST, trip_distance NULLS FIRST, RatecodeID NULLS FIRST,
         store_and_fwd_flag NULLS FIRST, payment_type NULLS FIRST, fare_amount NULLS FIRST, extra NULLS FIRST,
         mta_tax NULLS FIRST, tip_amount NULLS FIRST, tolls_amount NULLS FIRST,
         improvement_surcharge NULLS FIRST, congestion_surcharge NULLS FIRST) AS INTEGER) AS rank, *
FROM trips
ORDER BY rank LIMIT 20
"""

DISTINCT_TRIP_CODES_SQL = """
SELECT DISTINCT VendorID, RatecodeID, payment_type FROM trips
"""
