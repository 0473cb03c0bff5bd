"""Reference SQL (DuckDB dialect) for jobs on cab movement, surges, revenue and late deliveries."""

from __future__ import annotations

from cabmetrics.plans.reference_sql import RAW_CTE, STREAM_VALID_TRIPS_SQL, TRUSTED_CTES

BASIC_CTE = f"""{RAW_CTE},
basic AS (
  SELECT *, try_cast(CASE WHEN regexp_full_match(trim(pickup_location_id), '[0-9]+') THEN trim(pickup_location_id) END AS INT) AS pu,
         try_cast(CASE WHEN regexp_full_match(trim(dropoff_location_id), '[0-9]+') THEN trim(dropoff_location_id) END AS INT) AS dropped
  FROM raw WHERE pickup_datetime < dropoff_datetime AND trip_distance > 0 AND fare_amount > 0
)"""

ZONE_CAB_BALANCE_SQL = f"""WITH {BASIC_CTE},
events AS (
  SELECT pu AS LocationID, date_trunc('hour', pickup_datetime) AS hour_start, 1 AS p, 0 AS d FROM basic
  UNION ALL SELECT dropped, date_trunc('hour', dropoff_datetime), 0, 1 FROM basic
),
hourly AS (
  SELECT LocationID, hour_start, sum(p)::BIGINT AS pickups, sum(d)::BIGINT AS dropoffs
  FROM events WHERE LocationID IN (SELECT LocationID FROM zones) GROUP BY ALL
)
SELECT *, sum(dropoffs - pickups) OVER (PARTITION BY LocationID ORDER BY hour_start)::BIGINT AS balance FROM hourly"""

SHARED_RIDE_POTENTIAL_SQL = f"""WITH {BASIC_CTE},
named AS (SELECT LocationID FROM zones WHERE Zone <> 'N/A' AND Borough <> 'N/A'),
t AS (SELECT DISTINCT trip_id, pu, dropped, pickup_datetime AS at FROM basic
      WHERE pu IN (FROM named) AND dropped IN (FROM named)),
marked AS (
  SELECT a.pu, a.trip_id, EXISTS (
    SELECT 1 FROM t b WHERE b.pu = a.pu AND b.dropped = a.dropped AND b.trip_id <> a.trip_id
      AND b.at BETWEEN a.at - INTERVAL 300 SECOND AND a.at + INTERVAL 300 SECOND) AS near
  FROM t a
)
SELECT pu AS LocationID, count(DISTINCT trip_id) AS trips, count(DISTINCT trip_id) FILTER (near) AS poolable_trips,
       count(DISTINCT trip_id) FILTER (near) / count(DISTINCT trip_id) * 100 AS poolable_pct
FROM marked GROUP BY pu"""

DELIVERY_DRIFT_CHECK_SQL = """WITH v AS (
  SELECT data_file_year AS y, data_file_month AS m, unnest([
    {'measure': 'trip_distance', 'x': trip_distance::DOUBLE}, {'measure': 'fare_amount', 'x': fare_amount::DOUBLE},
    {'measure': 'passenger_count', 'x': passenger_count::DOUBLE},
    {'measure': 'trip_minutes', 'x': date_diff('microsecond', pickup_datetime, dropoff_datetime) / 60000000.0}], recursive := true)
  FROM taxi_trips
),
d AS (
  SELECT y, m, measure, count(*) AS rows, count(x) AS n, row_number() OVER (PARTITION BY measure ORDER BY y, m) AS k
  FROM v GROUP BY y, m, measure
),
step AS (
  SELECT measure, k, x, 1.0 / n AS up FROM v JOIN d USING (y, m, measure) WHERE x IS NOT NULL
  UNION ALL SELECT measure, k + 1, x, -1.0 / n FROM v JOIN d USING (y, m, measure) WHERE x IS NOT NULL
),
gap AS (SELECT measure, k, abs(sum(sum(up)) OVER (PARTITION BY measure, k ORDER BY x)) AS g FROM step GROUP BY measure, k, x)
SELECT y AS data_file_year, m AS data_file_month, measure, rows, (rows - n) / rows * 100 AS missing_pct,
       CASE WHEN n > 0 AND lag(n) OVER (PARTITION BY measure ORDER BY k) > 0 THEN g END AS drift
FROM d LEFT JOIN (SELECT measure, k, max(g) AS g FROM gap GROUP BY ALL) USING (measure, k)"""

CABS_IN_USE_BY_HOUR_SQL = f"""WITH {BASIC_CTE},
t AS (SELECT DISTINCT trip_id, pickup_datetime AS a, dropoff_datetime AS b FROM basic),
h AS (SELECT unnest(generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2022-12-31 23:00:00', INTERVAL 1 HOUR)) AS hour_start),
inside AS (
  SELECT hour_start, greatest(a, hour_start) AS a, least(b, hour_start + INTERVAL 1 HOUR) AS b
  FROM h JOIN t ON a < hour_start + INTERVAL 1 HOUR AND b > hour_start
),
at_once AS (
  SELECT x.hour_start, x.a, count(*) AS n
  FROM (SELECT DISTINCT hour_start, a FROM inside) x JOIN inside y ON y.hour_start = x.hour_start AND y.a <= x.a AND y.b > x.a
  GROUP BY ALL
),
peak AS (SELECT hour_start, max(n) AS n FROM at_once GROUP BY ALL),
busy AS (SELECT hour_start, sum(epoch_us(b) - epoch_us(a)) / 3600000000.0 AS cabs FROM inside GROUP BY ALL)
SELECT hour_start, coalesce(n, 0) AS peak_cabs, coalesce(cabs, 0) AS avg_cabs
FROM h LEFT JOIN peak USING (hour_start) LEFT JOIN busy USING (hour_start)"""

REVENUE_BREAKDOWN_SQL = f"""{TRUSTED_CTES},
m AS (SELECT month(pickup_datetime)::INT AS pickup_month, * FROM trusted)
SELECT pickup_month, payment_type, count(*) AS trips, coalesce(sum(fare_amount), 0) AS fares,
       coalesce(sum(tip_amount), 0)::DOUBLE AS tips, coalesce(sum(tolls_amount), 0)::DOUBLE AS tolls,
       (coalesce(sum(extra), 0) + coalesce(sum(mta_tax), 0) + coalesce(sum(imp_surcharge), 0) + coalesce(sum(airport_fee), 0))::DOUBLE AS surcharges,
       coalesce(sum(total_amount), 0)::DOUBLE AS charged,
       sum(tip_amount)::DOUBLE / nullif(sum(fare_amount), 0) * 100 AS tip_pct
FROM m GROUP BY GROUPING SETS ((pickup_month, payment_type), (pickup_month), (payment_type), ())"""

STREAM_SURGE_ALERTS_SQL = f"""WITH s AS ({STREAM_VALID_TRIPS_SQL}),
h AS (SELECT LocationID, date_trunc('hour', pickup_datetime) AS at, count(*) AS n FROM s WHERE LocationID IS NOT NULL GROUP BY ALL),
e AS (
  SELECT h.LocationID, h.at AS hour_start, h.n AS trips, coalesce(sum(b.n), 0) / 7 AS expected
  FROM h LEFT JOIN h b ON b.LocationID = h.LocationID AND hour(b.at) = hour(h.at) AND b.at < h.at AND b.at >= h.at - INTERVAL 7 DAY
  WHERE h.at >= TIMESTAMP '2022-01-08' GROUP BY ALL
)
SELECT * FROM e WHERE trips - 3 >= 2 * expected - 1e-9"""

MONTH_COMPLETION_SQL = f"""WITH {RAW_CTE},
c AS (
  SELECT month(pickup_datetime) AS m, data_file_year AS y, data_file_month AS f,
         (data_file_year - 2022) * 12 + data_file_month AS d, count(*) AS n
  FROM raw GROUP BY ALL
),
r AS (  -- trips of month m that came at most k months later
  SELECT m, k, coalesce((SELECT sum(n) FROM c WHERE c.m = months.m AND c.d - c.m <= k), 0) AS n
  FROM (SELECT unnest(range(1, 13)) AS m) months, (SELECT unnest(range(0, (SELECT max(d) FROM c))) AS k) lags
),
deliveries AS (SELECT DISTINCT y, f, d FROM c),
growth AS (
  SELECT d, r.k, sum(r.n) / nullif(sum(b.n), 0) AS g
  FROM deliveries, r JOIN r b ON b.m = r.m AND b.k = r.k - 1 WHERE r.m + r.k <= d GROUP BY ALL
)
SELECT y AS data_file_year, f AS data_file_month, m::INT AS pickup_month, n::BIGINT AS received,
       n * coalesce((SELECT product(coalesce(g, 1)) FROM growth WHERE growth.d = deliveries.d AND growth.k > r.k), 1) AS estimate
FROM deliveries JOIN r ON r.k = d - m"""

MOVEMENT_SQL = {
    "cabs_in_use_by_hour": CABS_IN_USE_BY_HOUR_SQL,
    "revenue_breakdown": REVENUE_BREAKDOWN_SQL,
    "month_completion": MONTH_COMPLETION_SQL,
    "zone_cab_balance": ZONE_CAB_BALANCE_SQL,
    "shared_ride_potential": SHARED_RIDE_POTENTIAL_SQL,
    "delivery_drift_check": DELIVERY_DRIFT_CHECK_SQL,
}
