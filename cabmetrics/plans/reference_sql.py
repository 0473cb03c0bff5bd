"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is a complete statement over the tables registered as views
under their own names (taxi_trips, trip_files, trip_text_feed, zones).  The
tests run these on DuckDB and compare with the Spark jobs; they are an
independent statement of the rules, not the implementation.
"""

from __future__ import annotations

# Time bands as SQL: hour ranges and their labels (exact text, accents included).
TIME_BAND_CASE = """CASE
      WHEN hour(pickup_datetime) >= 6 AND hour(pickup_datetime) < 10 THEN 'Mañana (Pico)'
      WHEN hour(pickup_datetime) >= 10 AND hour(pickup_datetime) < 16 THEN 'Mediodía (Valle)'
      WHEN hour(pickup_datetime) >= 16 AND hour(pickup_datetime) < 20 THEN 'Tarde (Pico)'
      WHEN hour(pickup_datetime) >= 20 AND hour(pickup_datetime) < 24 THEN 'Noche (Valle)'
      ELSE 'Madrugada' END"""

RAW_CTE = """raw AS (
  SELECT * FROM taxi_trips
  WHERE pickup_datetime >= TIMESTAMP '2022-01-01 00:00:00'
    AND pickup_datetime < TIMESTAMP '2023-01-01 00:00:00'
)"""

ZONES_CTE = """zl AS (
  SELECT LocationID,
         NULLIF(Borough, 'N/A') AS Borough,
         NULLIF(Zone, 'N/A') AS Zone,
         NULLIF(service_zone, 'N/A') AS service_zone
  FROM zones
)"""

# Ordered cleaning rules over a CTE named ``src`` with double measures.
CLEANING_CTES = """r2 AS (
  SELECT * FROM src
  WHERE pickup_datetime < dropoff_datetime AND trip_distance > 0 AND fare_amount > 0
),
dq AS (
  SELECT count(trip_distance) AS n,
         quantile_cont(trip_distance, 0.25) AS q1, quantile_cont(trip_distance, 0.75) AS q3
  FROM r2
),
r3 AS (
  SELECT r2.* FROM r2, dq
  WHERE r2.trip_distance >= dq.q1 - 1.5 * (dq.q3 - dq.q1)
    AND r2.trip_distance <= dq.q3 + 1.5 * (dq.q3 - dq.q1)
),
fq AS (
  SELECT count(fare_amount) AS n,
         quantile_cont(fare_amount, 0.25) AS q1, quantile_cont(fare_amount, 0.75) AS q3
  FROM r3
),
r4 AS (
  SELECT r3.* FROM r3, fq
  WHERE r3.fare_amount >= fq.q1 - 1.5 * (fq.q3 - fq.q1)
    AND r3.fare_amount <= fq.q3 + 1.5 * (fq.q3 - fq.q1)
),
r6 AS (
  SELECT * REPLACE (coalesce(passenger_count, 1) AS passenger_count)
  FROM r4 WHERE trip_distance < 100 AND fare_amount < 500
)"""

ZONE_KEY = """CASE WHEN regexp_full_match(trim({c}), '[0-9]+') THEN TRY_CAST(trim({c}) AS INTEGER) END"""

TRUSTED_CTES = f"""WITH {RAW_CTE},
src AS (
  SELECT * REPLACE (CAST(trip_distance AS DOUBLE) AS trip_distance, CAST(fare_amount AS DOUBLE) AS fare_amount)
  FROM raw
),
{CLEANING_CTES},
{ZONES_CTE},
trusted AS (
  SELECT r6.*, zl.LocationID, zl.Borough, zl.Zone, zl.service_zone
  FROM r6 LEFT JOIN zl ON zl.LocationID = {ZONE_KEY.format(c="r6.pickup_location_id")}
),
refined AS (
  SELECT *,
    CAST(hour(pickup_datetime) AS INTEGER) AS hour,
    dayname(pickup_datetime) AS day_of_week,
    (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60000000.0 AS trip_duration,
    {TIME_BAND_CASE} AS time_band
  FROM trusted
),
ratios AS (
  SELECT *, fare_amount / trip_distance AS fare_per_mile,
         fare_amount / trip_duration AS fare_per_min,
         trip_distance / (trip_duration / 60.0) AS speed_mph
  FROM refined
  WHERE trip_distance > 0 AND fare_amount > 0 AND trip_duration > 1
),
eligible AS (SELECT * FROM ratios WHERE Zone IS NOT NULL AND Borough IS NOT NULL)"""


def _ranked(source: str, keys: str, partition: str = "") -> str:
    """KPI aggregate of ``source`` grouped by ``keys`` with average-tie ranks."""
    part = f"PARTITION BY {partition}" if partition else ""
    sep = ", " if partition else ""
    return f"""kpi AS (
  SELECT {keys}, count(*) AS trip_count,
         avg(fare_per_mile) AS avg_fare_per_mile,
         avg(fare_per_min) AS avg_fare_per_min,
         avg(speed_mph) AS avg_speed_mph
  FROM {source} GROUP BY {keys}
),
ranked AS (
  SELECT *,
    CAST(rank() OVER ({part} ORDER BY round(avg_fare_per_mile, 9) DESC)
      + (count(*) OVER (PARTITION BY {partition}{sep}round(avg_fare_per_mile, 9)) - 1) / 2.0 AS DOUBLE)
      AS profitability_rank,
    CAST(rank() OVER ({part} ORDER BY round(avg_speed_mph, 9) DESC)
      + (count(*) OVER (PARTITION BY {partition}{sep}round(avg_speed_mph, 9)) - 1) / 2.0 AS DOUBLE)
      AS efficiency_rank
  FROM kpi
)"""


KPI_SELECT = """trip_count, avg_fare_per_mile, avg_fare_per_min, avg_speed_mph, profitability_rank, efficiency_rank"""

TRUSTED_TRIPS_SQL = f"""{TRUSTED_CTES}
SELECT * FROM trusted"""

REFINED_TRIPS_SQL = f"""{TRUSTED_CTES}
SELECT * FROM refined"""

REJECTS_TIME_ORDER_SQL = f"""WITH {RAW_CTE}
SELECT * FROM raw WHERE NOT coalesce(pickup_datetime < dropoff_datetime, false)"""

REJECTS_POSITIVE_SQL = f"""WITH {RAW_CTE}
SELECT * FROM raw
WHERE pickup_datetime < dropoff_datetime
  AND NOT coalesce(trip_distance > 0 AND fare_amount > 0, false)"""

BASIC_VALID_TRIPS_SQL = f"""WITH {RAW_CTE}
SELECT * FROM raw
WHERE pickup_datetime < dropoff_datetime AND trip_distance > 0 AND fare_amount > 0"""

IQR_FENCES_SQL = f"""{TRUSTED_CTES}
SELECT 'trip_distance' AS "column", n, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM dq
UNION ALL
SELECT 'fare_amount', n, q1, q3, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1) FROM fq"""

ZONE_EFFICIENCY_SQL = f"""{TRUSTED_CTES},
{_ranked("eligible", "Zone, Borough")}
SELECT Zone, Borough, {KPI_SELECT} FROM ranked"""

TOP_PROFITABLE_ZONES_SQL = f"""{TRUSTED_CTES},
{_ranked("eligible", "Zone, Borough")}
SELECT Zone, Borough, {KPI_SELECT},
       CAST(row_number() OVER (ORDER BY avg_fare_per_mile DESC, Zone, Borough) AS INTEGER) AS position
FROM ranked
ORDER BY avg_fare_per_mile DESC, Zone, Borough
LIMIT 10"""

TOP_ZONES_BRIEF_SQL = f"""SELECT Zone, Borough, avg_fare_per_mile, trip_count, position
FROM ({TOP_PROFITABLE_ZONES_SQL})"""

OVERALL_KPIS_SQL = f"""{TRUSTED_CTES},
{_ranked("eligible", "Zone, Borough")}
SELECT count(*) AS zone_count, avg(avg_fare_per_mile) AS avg_fare_per_mile,
       avg(avg_fare_per_min) AS avg_fare_per_min, avg(avg_speed_mph) AS avg_speed_mph
FROM ranked"""

ZONE_KPIS_BY_LOCATION_ID_SQL = f"""{TRUSTED_CTES},
{_ranked("(SELECT * FROM ratios WHERE LocationID IS NOT NULL)", "LocationID, Zone, Borough")}
SELECT LocationID, Zone, Borough, {KPI_SELECT} FROM ranked"""

BOROUGH_KPIS_SQL = f"""{TRUSTED_CTES},
{_ranked("(SELECT * FROM ratios WHERE Borough IS NOT NULL)", "Borough")}
SELECT Borough, {KPI_SELECT} FROM ranked"""

SERVICE_ZONE_KPIS_SQL = f"""{TRUSTED_CTES},
{_ranked("(SELECT * FROM ratios WHERE service_zone IS NOT NULL)", "service_zone")}
SELECT service_zone, {KPI_SELECT} FROM ranked"""

ZONE_EFFICIENCY_BY_BAND_SQL = f"""{TRUSTED_CTES},
{_ranked("eligible", "time_band, Zone, Borough", "time_band")}
SELECT time_band, Zone, Borough, {KPI_SELECT} FROM ranked"""

MONTHLY_ZONE_KPIS_SQL = f"""{TRUSTED_CTES},
{_ranked("(SELECT *, CAST(month(pickup_datetime) AS INTEGER) AS month FROM eligible)", "month, Zone, Borough", "month")}
SELECT month, Zone, Borough, trip_count, avg_fare_per_mile, avg_fare_per_min, avg_speed_mph, profitability_rank
FROM ranked"""

ZONE_RANK_CHANGES_BY_MONTH_SQL = f"""WITH m AS ({MONTHLY_ZONE_KPIS_SQL})
SELECT cur.month, cur.Zone, cur.Borough, cur.profitability_rank,
       prev.profitability_rank AS prev_rank,
       prev.profitability_rank - cur.profitability_rank AS rank_change
FROM m AS cur LEFT JOIN m AS prev
  ON prev.Zone = cur.Zone AND prev.Borough = cur.Borough AND prev.month = cur.month - 1"""

DEMAND_BY_DAY_BAND_SQL = f"""{TRUSTED_CTES}
SELECT day_of_week, time_band, count(*) AS trip_count,
       avg(trip_duration) AS avg_duration_min, avg(fare_amount) AS avg_fare_usd
FROM refined GROUP BY day_of_week, time_band
ORDER BY day_of_week, time_band"""

DEMAND_BY_BOROUGH_BAND_SQL = f"""{TRUSTED_CTES}
SELECT Borough, time_band, count(*) AS trip_count,
       avg(trip_duration) AS avg_duration_min, avg(fare_amount) AS avg_fare_usd
FROM refined WHERE Borough IS NOT NULL GROUP BY Borough, time_band"""

DEMAND_BY_ZONE_BAND_SQL = f"""{TRUSTED_CTES}
SELECT LocationID, time_band, any_value(Zone) AS Zone, count(*) AS trip_count,
       avg(trip_duration) AS avg_duration_min, avg(fare_amount) AS avg_fare_usd
FROM refined WHERE LocationID IS NOT NULL GROUP BY LocationID, time_band"""

DEMAND_BY_WEEKDAY_HOUR_SQL = f"""{TRUSTED_CTES}
SELECT day_of_week, hour, count(*) AS trip_count, avg(fare_amount) AS avg_fare_usd,
       count(*) * 100.0 / (SELECT count(*) FROM refined) AS share_pct
FROM refined GROUP BY day_of_week, hour"""

TOP_ZONES_PER_DAY_BAND_SQL = f"""{TRUSTED_CTES},
c AS (
  SELECT day_of_week, time_band, Zone, Borough, count(*) AS trip_count
  FROM refined WHERE Zone IS NOT NULL AND Borough IS NOT NULL
  GROUP BY day_of_week, time_band, Zone, Borough
),
p AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day_of_week, time_band
                        ORDER BY trip_count DESC, Zone, Borough) AS INTEGER) AS position
  FROM c
)
SELECT day_of_week, time_band, position, Zone, Borough, trip_count FROM p WHERE position <= 3"""

PICKUP_DROPOFF_FLOWS_SQL = f"""{TRUSTED_CTES}
SELECT t.LocationID AS pickup_id, d.LocationID AS dropoff_id, t.Zone AS pickup_zone, d.Zone AS dropoff_zone,
       count(*) AS trip_count, avg(t.fare_amount) AS avg_fare_usd, avg(t.trip_distance) AS avg_distance
FROM trusted t JOIN zl d ON d.LocationID = {ZONE_KEY.format(c="t.dropoff_location_id")}
WHERE t.LocationID IS NOT NULL
GROUP BY t.LocationID, d.LocationID, t.Zone, d.Zone"""

DAILY_TRIP_SERIES_SQL = f"""{TRUSTED_CTES},
daily AS (
  SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
         CAST(sum(CAST(fare_amount AS DECIMAL(18, 2))) AS DOUBLE) AS revenue
  FROM refined GROUP BY 1
),
spine AS (
  SELECT CAST(d AS DATE) AS pickup_date
  FROM (SELECT min(pickup_date) AS lo, max(pickup_date) AS hi FROM daily),
       generate_series(lo, hi, INTERVAL 1 DAY) AS g(d)
),
filled AS (
  SELECT s.pickup_date, coalesce(d.trips, 0) AS trips, coalesce(d.revenue, 0.0) AS revenue
  FROM spine s LEFT JOIN daily d USING (pickup_date)
)
SELECT pickup_date, trips, revenue,
       avg(trips) OVER (ORDER BY pickup_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS trips_7d_avg
FROM filled"""

UNMATCHED_PICKUP_IDS_SQL = f"""{TRUSTED_CTES}
SELECT pickup_location_id, count(*) AS trip_count,
       CAST(coalesce(sum(CAST(fare_amount AS DECIMAL(18, 2))), 0) AS DOUBLE) AS revenue
FROM trusted WHERE LocationID IS NULL GROUP BY pickup_location_id"""

TRIP_RATIOS_SQL = f"""{TRUSTED_CTES}
SELECT trip_id, pickup_datetime, LocationID, Zone, Borough, trip_duration, fare_per_mile, fare_per_min, speed_mph
FROM eligible"""

ZONE_FARE_PER_MILE_OUTLIERS_SQL = f"""{TRUSTED_CTES},
s AS (
  SELECT Zone, Borough, avg(fare_per_mile) AS zone_mean, stddev_pop(fare_per_mile) AS zone_std
  FROM eligible GROUP BY Zone, Borough
)
SELECT e.trip_id, e.pickup_datetime, e.Zone, e.Borough, e.fare_per_mile, s.zone_mean, s.zone_std,
       (e.fare_per_mile - s.zone_mean) / s.zone_std AS z_score
FROM eligible e JOIN s USING (Zone, Borough)
WHERE s.zone_std > 0 AND abs(e.fare_per_mile - s.zone_mean) > 3 * s.zone_std"""

QUALITY_IMPACT_SQL = f"""{TRUSTED_CTES},
a AS (
  SELECT (SELECT count(*) FROM raw) AS raw_rows,
         (SELECT count(*) FROM refined) AS clean_rows,
         (SELECT CAST(coalesce(sum(fare_amount), 0) AS DOUBLE) FROM raw) AS gross_revenue,
         (SELECT CAST(coalesce(sum(CAST(fare_amount AS DECIMAL(18, 2))), 0) AS DOUBLE) FROM refined) AS net_revenue
)
SELECT raw_rows, clean_rows, raw_rows - clean_rows AS discarded_rows,
       CASE WHEN raw_rows > 0 THEN (raw_rows - clean_rows) * 100.0 / raw_rows END AS discarded_pct,
       CASE WHEN raw_rows > 0 THEN printf('%.2f%%', (raw_rows - clean_rows) * 100.0 / raw_rows) END AS discarded_pct_text,
       gross_revenue, net_revenue,
       CASE WHEN gross_revenue <> 0 THEN (gross_revenue - net_revenue) / gross_revenue * 100.0 END AS revenue_impact_pct
FROM a"""

GROSS_VS_NET_REVENUE_SQL = f"""WITH q AS ({QUALITY_IMPACT_SQL})
SELECT 'gross_revenue' AS label, gross_revenue AS revenue FROM q
UNION ALL SELECT 'net_revenue', net_revenue FROM q"""

MONTHLY_QUALITY_IMPACT_SQL = f"""{TRUSTED_CTES},
r AS (
  SELECT data_file_year, data_file_month, count(*) AS raw_rows,
         CAST(coalesce(sum(fare_amount), 0) AS DOUBLE) AS gross_revenue
  FROM raw GROUP BY 1, 2
),
c AS (
  SELECT data_file_year, data_file_month, count(*) AS clean_rows,
         CAST(coalesce(sum(CAST(fare_amount AS DECIMAL(18, 2))), 0) AS DOUBLE) AS net_revenue
  FROM refined GROUP BY 1, 2
)
SELECT r.data_file_year, r.data_file_month, r.raw_rows, coalesce(c.clean_rows, 0) AS clean_rows,
       (r.raw_rows - coalesce(c.clean_rows, 0)) * 100.0 / r.raw_rows AS discarded_pct,
       r.gross_revenue, coalesce(c.net_revenue, 0.0) AS net_revenue,
       CASE WHEN r.gross_revenue <> 0
            THEN (r.gross_revenue - coalesce(c.net_revenue, 0.0)) / r.gross_revenue * 100.0 END AS revenue_impact_pct
FROM r LEFT JOIN c USING (data_file_year, data_file_month)"""

RAW_YEAR_TRIPS_SQL = f"""WITH {RAW_CTE}
SELECT * FROM raw"""

CAPPED_YEAR_EXTRACT_KEYS_SQL = f"""WITH {RAW_CTE}
SELECT pickup_datetime, trip_id FROM raw ORDER BY pickup_datetime, trip_id LIMIT 10000"""

DUPLICATE_TRIP_RECORDS_SQL = """WITH v AS (
  SELECT *, count(*) AS n FROM taxi_trips GROUP BY ALL
)
SELECT trip_id, sum(n) AS copies, count(*) = 1 AS identical, count(*) AS distinct_versions,
       count(DISTINCT data_file_month) AS months
FROM v GROUP BY trip_id HAVING sum(n) > 1"""

LATE_DELIVERED_TRIPS_SQL = """WITH t AS (
  SELECT data_file_year, data_file_month,
         CAST(year(pickup_datetime) AS INTEGER) AS pickup_year, CAST(month(pickup_datetime) AS INTEGER) AS pickup_month
  FROM taxi_trips WHERE pickup_datetime IS NOT NULL
)
SELECT data_file_year, data_file_month, pickup_year, pickup_month, count(*) AS rows,
       CAST(12 * (data_file_year - pickup_year) + (data_file_month - pickup_month) AS INTEGER) AS lag_months
FROM t
WHERE pickup_year <> data_file_year OR pickup_month <> data_file_month
GROUP BY 1, 2, 3, 4"""

PICKUP_YEAR_DISTRIBUTION_SQL = """SELECT CAST(year(pickup_datetime) AS INTEGER) AS pickup_year, count(*) AS rows,
       count(*) * 100.0 / (SELECT count(*) FROM taxi_trips) AS share_pct
FROM taxi_trips GROUP BY 1"""

ZONE_TRIP_SHARE_SQL = f"""WITH {RAW_CTE},
g AS (
  SELECT pickup_location_id, count(*) AS rows,
         count(*) * 100.0 / (SELECT count(*) FROM raw) AS share_pct
  FROM raw GROUP BY 1
),
p AS (
  SELECT *, CAST(row_number() OVER (ORDER BY rows DESC, pickup_location_id ASC NULLS LAST) AS INTEGER) AS position
  FROM g
)
SELECT pickup_location_id, rows, share_pct, position,
       sum(share_pct) OVER (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_pct
FROM p"""

PROFILE_NON_NULL_SQL = f"""WITH {RAW_CTE}
UNPIVOT (SELECT count(COLUMNS(*)) FROM raw) ON COLUMNS(*) INTO NAME column_name VALUE present"""

PROFILE_NULLS_SQL = f"""WITH {RAW_CTE},
src AS (
  SELECT * REPLACE (CAST(trip_distance AS DOUBLE) AS trip_distance, CAST(fare_amount AS DOUBLE) AS fare_amount)
  FROM raw
),
{CLEANING_CTES}
UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM r6) ON COLUMNS(*) INTO NAME column_name VALUE missing"""

ROW_RULES = """pickup_datetime >= TIMESTAMP '2022-01-01 00:00:00' AND pickup_datetime < TIMESTAMP '2023-01-01 00:00:00'
  AND pickup_datetime < dropoff_datetime AND trip_distance > 0 AND fare_amount > 0
  AND trip_distance < 100 AND fare_amount < 500"""

STREAM_VALID_TRIPS_SQL = f"""WITH {ZONES_CTE},
v AS (
  SELECT * REPLACE (CAST(trip_distance AS DOUBLE) AS trip_distance, CAST(fare_amount AS DOUBLE) AS fare_amount,
                    coalesce(passenger_count, 1) AS passenger_count)
  FROM taxi_trips WHERE {ROW_RULES}
)
SELECT v.*, zl.LocationID, zl.Borough, zl.Zone, zl.service_zone
FROM v LEFT JOIN zl ON zl.LocationID = {ZONE_KEY.format(c="v.pickup_location_id")}"""

STREAM_DEMAND_BY_DAY_BAND_SQL = f"""WITH s AS ({STREAM_VALID_TRIPS_SQL})
SELECT dayname(pickup_datetime) AS day_of_week, {TIME_BAND_CASE} AS time_band, count(*) AS trip_count,
       avg((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60000000.0) AS avg_duration_min,
       avg(fare_amount) AS avg_fare_usd
FROM s GROUP BY 1, 2"""

STREAM_HOURLY_ZONE_COUNTS_SQL = f"""WITH s AS ({STREAM_VALID_TRIPS_SQL})
SELECT date_trunc('hour', pickup_datetime) AS window_start,
       date_trunc('hour', pickup_datetime) + INTERVAL 1 HOUR AS window_end,
       LocationID, count(*) AS trip_count,
       CAST(sum(CAST(fare_amount AS DECIMAL(18, 2))) AS DOUBLE) AS revenue
FROM s GROUP BY 1, 2, 3"""

STREAM_QUALITY_COUNTERS_SQL = f"""SELECT data_file_year, data_file_month, count(*) AS rows_received,
       count(*) FILTER (WHERE {ROW_RULES}) AS rows_valid,
       CAST(coalesce(sum(fare_amount), 0) AS DOUBLE) AS fare_received,
       CAST(coalesce(sum(fare_amount) FILTER (WHERE {ROW_RULES}), 0) AS DOUBLE) AS fare_valid
FROM taxi_trips GROUP BY 1, 2"""

STREAM_DEDUP_TRIPS_SQL = """SELECT DISTINCT * FROM taxi_trips"""

FARE_REGRESSION_SQL = f"""{TRUSTED_CTES},
m AS (
  SELECT count(*) AS n, avg(fare_amount) AS my, avg(trip_distance) AS ma, avg(trip_duration) AS mb,
         var_pop(trip_distance) * count(*) AS saa, var_pop(trip_duration) * count(*) AS sbb,
         covar_pop(trip_distance, trip_duration) * count(*) AS sab,
         covar_pop(trip_distance, fare_amount) * count(*) AS say,
         covar_pop(trip_duration, fare_amount) * count(*) AS sby,
         var_pop(fare_amount) * count(*) AS syy
  FROM eligible
),
c AS (
  SELECT *, (sbb * say - sab * sby) / (saa * sbb - sab * sab) AS ca,
            (saa * sby - sab * say) / (saa * sbb - sab * sab) AS cb
  FROM m
)
SELECT n, my - ca * ma - cb * mb AS intercept, ca AS coef_distance, cb AS coef_duration,
       1 - (syy - ca * say - cb * sby) / syy AS r2
FROM c"""

# --- the monthly-file layout --------------------------------------------------
# NaN is tested through its text form: DuckDB's isnan misses NaN read from these files.

FILE_LAYOUT_CTES = f"""WITH src AS (
  SELECT VendorID, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
         CASE WHEN CAST(passenger_count AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE passenger_count END AS passenger_count,
         CASE WHEN CAST(trip_distance AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE trip_distance END AS trip_distance,
         CASE WHEN CAST(RatecodeID AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE RatecodeID END AS RatecodeID,
         store_and_fwd_flag, PULocationID AS pickup_location_id, DOLocationID, payment_type,
         CASE WHEN CAST(fare_amount AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE fare_amount END AS fare_amount,
         CASE WHEN CAST(extra AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE extra END AS extra,
         CASE WHEN CAST(mta_tax AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE mta_tax END AS mta_tax,
         CASE WHEN CAST(tip_amount AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE tip_amount END AS tip_amount,
         CASE WHEN CAST(tolls_amount AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE tolls_amount END AS tolls_amount,
         CASE WHEN CAST(improvement_surcharge AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE improvement_surcharge END AS improvement_surcharge,
         CASE WHEN CAST(total_amount AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE total_amount END AS total_amount,
         CASE WHEN CAST(congestion_surcharge AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE congestion_surcharge END AS congestion_surcharge,
         CASE WHEN CAST(airport_fee AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE airport_fee END AS airport_fee
  FROM trip_files
  WHERE tpep_pickup_datetime >= TIMESTAMP '2022-01-01 00:00:00'
    AND tpep_pickup_datetime < TIMESTAMP '2023-01-01 00:00:00'
),
{CLEANING_CTES},
{ZONES_CTE},
trusted AS (
  SELECT r6.*, zl.LocationID, zl.Borough, zl.Zone, zl.service_zone
  FROM r6 LEFT JOIN zl ON zl.LocationID = r6.pickup_location_id
),
ratios AS (
  SELECT *, (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60000000.0 AS trip_duration
  FROM trusted
),
eligible AS (
  SELECT *, fare_amount / trip_distance AS fare_per_mile, fare_amount / trip_duration AS fare_per_min,
         trip_distance / (trip_duration / 60.0) AS speed_mph
  FROM ratios
  WHERE trip_distance > 0 AND fare_amount > 0 AND trip_duration > 1 AND Zone IS NOT NULL AND Borough IS NOT NULL
)"""

FILE_LAYOUT_TRUSTED_TRIPS_SQL = f"""{FILE_LAYOUT_CTES}
SELECT * FROM trusted"""

FILE_LAYOUT_ZONE_EFFICIENCY_SQL = f"""{FILE_LAYOUT_CTES},
{_ranked("eligible", "Zone, Borough")}
SELECT Zone, Borough, {KPI_SELECT} FROM ranked"""

FILE_LAYOUT_QUALITY_IMPACT_SQL = f"""{FILE_LAYOUT_CTES},
a AS (
  SELECT (SELECT count(*) FROM src) AS raw_rows, (SELECT count(*) FROM trusted) AS clean_rows,
         (SELECT coalesce(sum(fare_amount), 0) FROM src) AS gross_revenue,
         (SELECT coalesce(sum(fare_amount), 0) FROM trusted) AS net_revenue
)
SELECT raw_rows, clean_rows, raw_rows - clean_rows AS discarded_rows,
       CASE WHEN raw_rows > 0 THEN (raw_rows - clean_rows) * 100.0 / raw_rows END AS discarded_pct,
       CASE WHEN raw_rows > 0 THEN printf('%.2f%%', (raw_rows - clean_rows) * 100.0 / raw_rows) END AS discarded_pct_text,
       gross_revenue, net_revenue,
       CASE WHEN gross_revenue <> 0 THEN (gross_revenue - net_revenue) / gross_revenue * 100.0 END AS revenue_impact_pct
FROM a"""

# --- the hand-keyed text export ------------------------------------------------

TEXT_TIME = """CASE
  WHEN regexp_full_match(NULLIF(trim({c}), ''), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,6}})?')
    THEN TRY_CAST(replace(trim({c}), 'T', ' ') AS TIMESTAMP)
  WHEN regexp_full_match(NULLIF(trim({c}), ''), '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}')
    THEN try_strptime(trim({c}), '%m/%d/%Y %H:%M') END"""
TEXT_NUMBER = """CASE WHEN regexp_full_match(NULLIF(trim({c}), ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
  THEN TRY_CAST(trim({c}) AS DOUBLE) END"""
TEXT_ID = """CASE WHEN regexp_full_match(NULLIF(trim({c}), ''), '[0-9]+') THEN TRY_CAST(trim({c}) AS INTEGER) END"""

TEXT_FEED_TYPED_TRIPS_SQL = f"""SELECT record_id,
  {TEXT_TIME.format(c="tpep_pickup_datetime")} AS pickup_datetime,
  {TEXT_TIME.format(c="tpep_dropoff_datetime")} AS dropoff_datetime,
  {TEXT_NUMBER.format(c="trip_distance")} AS trip_distance,
  {TEXT_NUMBER.format(c="fare_amount")} AS fare_amount,
  {TEXT_NUMBER.format(c="passenger_count")} AS passenger_count,
  {TEXT_ID.format(c="PULocationID")} AS pickup_location_id,
  {TEXT_ID.format(c="DOLocationID")} AS dropoff_location_id,
  remarks
FROM trip_text_feed"""

TEXT_FEED_PARSE_ERRORS_SQL = f"""WITH cells AS (
  SELECT record_id, 'tpep_pickup_datetime' AS field, tpep_pickup_datetime AS raw_value,
         {TEXT_TIME.format(c="tpep_pickup_datetime")} IS NULL AS bad FROM trip_text_feed
  UNION ALL SELECT record_id, 'tpep_dropoff_datetime', tpep_dropoff_datetime,
         {TEXT_TIME.format(c="tpep_dropoff_datetime")} IS NULL FROM trip_text_feed
  UNION ALL SELECT record_id, 'trip_distance', trip_distance,
         {TEXT_NUMBER.format(c="trip_distance")} IS NULL FROM trip_text_feed
  UNION ALL SELECT record_id, 'fare_amount', fare_amount,
         {TEXT_NUMBER.format(c="fare_amount")} IS NULL FROM trip_text_feed
  UNION ALL SELECT record_id, 'passenger_count', passenger_count,
         {TEXT_NUMBER.format(c="passenger_count")} IS NULL FROM trip_text_feed
  UNION ALL SELECT record_id, 'PULocationID', PULocationID,
         {TEXT_ID.format(c="PULocationID")} IS NULL FROM trip_text_feed
  UNION ALL SELECT record_id, 'DOLocationID', DOLocationID,
         {TEXT_ID.format(c="DOLocationID")} IS NULL FROM trip_text_feed
)
SELECT record_id, field, raw_value FROM cells
WHERE bad AND NULLIF(trim(raw_value), '') IS NOT NULL"""

TEXT_FEED_TRUSTED_TRIPS_SQL = f"""WITH typed AS ({TEXT_FEED_TYPED_TRIPS_SQL}),
src AS (
  SELECT * FROM typed
  WHERE pickup_datetime >= TIMESTAMP '2022-01-01 00:00:00' AND pickup_datetime < TIMESTAMP '2023-01-01 00:00:00'
),
{CLEANING_CTES},
{ZONES_CTE}
SELECT r6.*, zl.LocationID, zl.Borough, zl.Zone, zl.service_zone
FROM r6 LEFT JOIN zl ON zl.LocationID = r6.pickup_location_id"""

UNIFIED_TRIP_SOURCES_SQL = f"""SELECT 'taxi_trips' AS source, trip_id AS source_id, pickup_datetime, dropoff_datetime,
       CAST(trip_distance AS DOUBLE) AS trip_distance, CAST(fare_amount AS DOUBLE) AS fare_amount,
       CAST(passenger_count AS DOUBLE) AS passenger_count,
       {ZONE_KEY.format(c="pickup_location_id")} AS pickup_location_id,
       {ZONE_KEY.format(c="dropoff_location_id")} AS dropoff_location_id
FROM taxi_trips
UNION ALL
SELECT 'trip_files', NULL, tpep_pickup_datetime, tpep_dropoff_datetime,
       CASE WHEN CAST(trip_distance AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE trip_distance END,
       CASE WHEN CAST(fare_amount AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE fare_amount END,
       CASE WHEN CAST(passenger_count AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE passenger_count END,
       CAST(PULocationID AS INTEGER), CAST(DOLocationID AS INTEGER)
FROM trip_files
UNION ALL
SELECT 'trip_text_feed', record_id, pickup_datetime, dropoff_datetime, trip_distance, fare_amount,
       passenger_count, pickup_location_id, dropoff_location_id
FROM ({TEXT_FEED_TYPED_TRIPS_SQL})"""

ZONE_LOOKUP_LOAD_SQL = f"""WITH {ZONES_CTE}
SELECT LocationID, Borough, Zone, service_zone FROM zl"""

ZONE_LOOKUP_ISSUES_SQL = """WITH z AS (
  SELECT *, lower(trim(Zone)) AS norm,
         count(*) FILTER (WHERE Zone <> 'N/A') OVER (PARTITION BY Zone) AS same_name,
         count(DISTINCT Zone) OVER (PARTITION BY lower(trim(Zone))) AS spellings
  FROM zones
)
SELECT LocationID, 'missing_borough' AS issue, Zone AS detail FROM z WHERE Borough = 'N/A'
UNION ALL SELECT LocationID, 'missing_zone', Zone FROM z WHERE Zone = 'N/A'
UNION ALL SELECT LocationID, 'missing_service_zone', Zone FROM z WHERE service_zone = 'N/A'
UNION ALL SELECT LocationID, 'shared_zone_name', Zone FROM z WHERE Zone <> 'N/A' AND same_name > 1
UNION ALL SELECT LocationID, 'near_duplicate_name', Zone FROM z WHERE spellings > 1
UNION ALL SELECT LocationID, 'edge_spaces', Zone FROM z WHERE Zone LIKE ' %' OR Zone LIKE '% '"""

# Each raw row with the first rule that drops it, else 'kept'.
REJECT_TAGS_CTE = """tagged AS (
  SELECT s.*, CASE
      WHEN NOT coalesce(s.pickup_datetime < s.dropoff_datetime, false) THEN 'time_order'
      WHEN NOT coalesce(s.trip_distance > 0 AND s.fare_amount > 0, false) THEN 'positive'
      WHEN NOT coalesce(s.trip_distance >= dq.q1 - 1.5 * (dq.q3 - dq.q1)
                        AND s.trip_distance <= dq.q3 + 1.5 * (dq.q3 - dq.q1), false) THEN 'distance_iqr'
      WHEN NOT coalesce(s.fare_amount >= fq.q1 - 1.5 * (fq.q3 - fq.q1)
                        AND s.fare_amount <= fq.q3 + 1.5 * (fq.q3 - fq.q1), false) THEN 'fare_iqr'
      WHEN NOT coalesce(s.trip_distance < 100 AND s.fare_amount < 500, false) THEN 'caps'
      ELSE 'kept' END AS reason
  FROM src s, dq, fq
)"""

REJECT_REASONS_BY_ZONE_SQL = f"""{TRUSTED_CTES},
{REJECT_TAGS_CTE}
SELECT pickup_location_id, reason, count(*) AS rows FROM tagged GROUP BY 1, 2"""

MONEY = "CAST(coalesce(sum(CAST(fare_amount AS DECIMAL(18, 2))), 0) AS DOUBLE)"

CLEANING_STAGE_COUNTS_SQL = f"""{TRUSTED_CTES},
stages AS (
  SELECT 'raw' AS stage, 1 AS stage_order, count(*) AS rows, {MONEY} AS revenue FROM src
  UNION ALL SELECT 'time_order', 2, count(*), {MONEY} FROM src WHERE pickup_datetime < dropoff_datetime
  UNION ALL SELECT 'positive', 3, count(*), {MONEY} FROM r2
  UNION ALL SELECT 'distance_iqr', 4, count(*), {MONEY} FROM r3
  UNION ALL SELECT 'fare_iqr', 5, count(*), {MONEY} FROM r4
  UNION ALL SELECT 'caps', 6, count(*), {MONEY} FROM r6
  UNION ALL SELECT 'zone_matched', 7, count(*), {MONEY} FROM trusted WHERE LocationID IS NOT NULL
  UNION ALL SELECT 'kpi_eligible', 8, count(*), {MONEY} FROM eligible
)
SELECT stage, CAST(stage_order AS INTEGER) AS stage_order, rows,
       lag(rows) OVER (ORDER BY stage_order) - rows AS removed, revenue
FROM stages"""

# --- single steps ------------------------------------------------------------

RAW_SQL = f"""WITH {RAW_CTE}
SELECT * FROM raw"""

FILTER_TIME_ORDER_SQL = f"""WITH {RAW_CTE}
SELECT * FROM raw WHERE pickup_datetime < dropoff_datetime"""

FILTER_POSITIVE_SQL = f"""WITH {RAW_CTE}
SELECT * FROM raw WHERE trip_distance > 0 AND fare_amount > 0"""

FILTER_IQR_SQL = f"""{TRUSTED_CTES}
SELECT * FROM r3"""

FILTER_IQR_CHAIN_SQL = f"""{TRUSTED_CTES}
SELECT * FROM r4"""

DROP_MISSING_SQL = f"""WITH {RAW_CTE}
SELECT * FROM raw
WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
  AND trip_distance IS NOT NULL AND fare_amount IS NOT NULL"""

FILL_DEFAULTS_SQL = f"""WITH {RAW_CTE}
SELECT * REPLACE (coalesce(passenger_count, 1) AS passenger_count) FROM raw"""

FILTER_CAPS_SQL = f"""{TRUSTED_CTES}
SELECT * FROM src WHERE trip_distance < 100 AND fare_amount < 500"""

FILTER_KPI_ELIGIBLE_SQL = f"""{TRUSTED_CTES}
SELECT * EXCLUDE (fare_per_mile, fare_per_min, speed_mph) FROM eligible"""

SELECT_COLUMNS_SQL = f"""SELECT Zone, Borough, avg_fare_per_mile, trip_count FROM ({TOP_PROFITABLE_ZONES_SQL})"""

JOIN_ZONE_LOOKUP_SQL = f"""WITH {RAW_CTE},
{ZONES_CTE}
SELECT raw.*, zl.LocationID, zl.Borough, zl.Zone, zl.service_zone
FROM raw LEFT JOIN zl ON zl.LocationID = {ZONE_KEY.format(c="raw.pickup_location_id")}"""

ROW_COUNTS_SQL = f"""{TRUSTED_CTES},
{REJECT_TAGS_CTE}
SELECT count(*) AS raw_rows,
       count(*) FILTER (WHERE reason = 'time_order') AS rejected_time_order,
       count(*) FILTER (WHERE reason = 'positive') AS rejected_positive,
       count(*) FILTER (WHERE reason = 'distance_iqr') AS rejected_distance_iqr,
       count(*) FILTER (WHERE reason = 'fare_iqr') AS rejected_fare_iqr,
       count(*) FILTER (WHERE reason IN ('caps', 'kept')) AS after_outliers,
       count(*) FILTER (WHERE reason = 'caps') AS rejected_caps,
       count(*) FILTER (WHERE reason = 'kept') AS final_rows
FROM tagged"""

REVENUE_TOTAL_SQL = f"""SELECT gross_revenue, net_revenue FROM ({QUALITY_IMPACT_SQL})"""

ZONE_KPIS_SQL = f"""{TRUSTED_CTES},
{_ranked("eligible", "Zone, Borough")}
SELECT Zone, Borough, trip_count, avg_fare_per_mile, avg_fare_per_min, avg_speed_mph FROM kpi"""

RANK_PROFITABILITY_SQL = f"""{TRUSTED_CTES},
{_ranked("eligible", "Zone, Borough")}
SELECT Zone, Borough, trip_count, avg_fare_per_mile, avg_fare_per_min, avg_speed_mph, profitability_rank FROM ranked"""

RANK_EFFICIENCY_SQL = f"""{TRUSTED_CTES},
{_ranked("eligible", "Zone, Borough")}
SELECT Zone, Borough, trip_count, avg_fare_per_mile, avg_fare_per_min, avg_speed_mph, efficiency_rank FROM ranked"""

SORT_GROUP_KEYS_SQL = f"""{TRUSTED_CTES},
{_ranked("eligible", "Zone, Borough")}
SELECT Zone, Borough, {KPI_SELECT}, CAST(row_number() OVER (ORDER BY Zone, Borough) AS INTEGER) AS position
FROM ranked"""

CAST_TIMESTAMP_STRICT_SQL = """SELECT trip_id, pickup_datetime, dropoff_datetime FROM taxi_trips"""

CAST_INT_KEY_SQL = """SELECT trip_id, CAST(pickup_location_id AS INTEGER) AS pickup_location_id,
       CAST(dropoff_location_id AS INTEGER) AS dropoff_location_id
FROM taxi_trips"""

PICKUP_HOUR_SQL = f"""WITH {RAW_CTE}
SELECT trip_id, pickup_datetime, CAST(hour(pickup_datetime) AS INTEGER) AS hour FROM raw"""

PICKUP_DAY_NAME_SQL = f"""WITH {RAW_CTE}
SELECT trip_id, pickup_datetime, dayname(pickup_datetime) AS day_of_week FROM raw"""

TRIP_DURATION_SQL = f"""WITH {RAW_CTE}
SELECT trip_id, pickup_datetime, dropoff_datetime,
       (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60000000.0 AS trip_duration
FROM raw"""

TIME_BAND_SQL = f"""WITH {RAW_CTE}
SELECT trip_id, pickup_datetime, CAST(hour(pickup_datetime) AS INTEGER) AS hour, {TIME_BAND_CASE} AS time_band
FROM raw"""

FARE_PER_MILE_SQL = f"""{TRUSTED_CTES}
SELECT trip_id, pickup_datetime, Zone, Borough, fare_per_mile FROM eligible"""

FARE_PER_MIN_SQL = f"""{TRUSTED_CTES}
SELECT trip_id, pickup_datetime, Zone, Borough, fare_per_min FROM eligible"""

SPEED_MPH_SQL = f"""{TRUSTED_CTES}
SELECT trip_id, pickup_datetime, Zone, Borough, speed_mph FROM eligible"""

PERCENT_REMOVED_SQL = f"""SELECT discarded_pct AS rows_removed_pct, revenue_impact_pct AS revenue_removed_pct
FROM ({QUALITY_IMPACT_SQL})"""

FORMAT_REPORT_VALUES_SQL = f"""SELECT discarded_pct_text,
       printf('%.2f%%', revenue_impact_pct) AS revenue_impact_pct_text,
       '$' || format('{{:,.2f}}', gross_revenue) AS gross_revenue_text,
       '$' || format('{{:,.2f}}', net_revenue) AS net_revenue_text
FROM ({QUALITY_IMPACT_SQL})"""

SCAN_PARQUET_SQL = """SELECT * FROM trip_files"""

RENAME_ALIASES_SQL = """SELECT VendorID, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID AS pickup_location_id,
       DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, congestion_surcharge, airport_fee
FROM trip_files"""

REFERENCE_SQL: dict[str, str] = {
    "trusted_trips": TRUSTED_TRIPS_SQL,
    "refined_trips": REFINED_TRIPS_SQL,
    "rejects_time_order": REJECTS_TIME_ORDER_SQL,
    "rejects_positive": REJECTS_POSITIVE_SQL,
    "basic_valid_trips": BASIC_VALID_TRIPS_SQL,
    "iqr_fences": IQR_FENCES_SQL,
    "profile_non_null": PROFILE_NON_NULL_SQL,
    "profile_nulls": PROFILE_NULLS_SQL,
    "zone_efficiency": ZONE_EFFICIENCY_SQL,
    "top_profitable_zones": TOP_PROFITABLE_ZONES_SQL,
    "top_zones_brief": TOP_ZONES_BRIEF_SQL,
    "overall_kpis": OVERALL_KPIS_SQL,
    "zone_kpis_by_location_id": ZONE_KPIS_BY_LOCATION_ID_SQL,
    "borough_kpis": BOROUGH_KPIS_SQL,
    "service_zone_kpis": SERVICE_ZONE_KPIS_SQL,
    "zone_efficiency_by_band": ZONE_EFFICIENCY_BY_BAND_SQL,
    "monthly_zone_kpis": MONTHLY_ZONE_KPIS_SQL,
    "zone_rank_changes_by_month": ZONE_RANK_CHANGES_BY_MONTH_SQL,
    "demand_by_day_band": DEMAND_BY_DAY_BAND_SQL,
    "demand_by_borough_band": DEMAND_BY_BOROUGH_BAND_SQL,
    "demand_by_zone_band": DEMAND_BY_ZONE_BAND_SQL,
    "demand_by_weekday_hour": DEMAND_BY_WEEKDAY_HOUR_SQL,
    "top_zones_per_day_band": TOP_ZONES_PER_DAY_BAND_SQL,
    "pickup_dropoff_flows": PICKUP_DROPOFF_FLOWS_SQL,
    "daily_trip_series": DAILY_TRIP_SERIES_SQL,
    "unmatched_pickup_ids": UNMATCHED_PICKUP_IDS_SQL,
    "trip_ratios": TRIP_RATIOS_SQL,
    "zone_fare_per_mile_outliers": ZONE_FARE_PER_MILE_OUTLIERS_SQL,
    "quality_impact": QUALITY_IMPACT_SQL,
    "gross_vs_net_revenue": GROSS_VS_NET_REVENUE_SQL,
    "monthly_quality_impact": MONTHLY_QUALITY_IMPACT_SQL,
    "raw_year_trips": RAW_YEAR_TRIPS_SQL,
    "incremental_raw_load": RAW_YEAR_TRIPS_SQL,
    "duplicate_trip_records": DUPLICATE_TRIP_RECORDS_SQL,
    "late_delivered_trips": LATE_DELIVERED_TRIPS_SQL,
    "pickup_year_distribution": PICKUP_YEAR_DISTRIBUTION_SQL,
    "zone_trip_share": ZONE_TRIP_SHARE_SQL,
    "file_layout_trusted_trips": FILE_LAYOUT_TRUSTED_TRIPS_SQL,
    "file_layout_zone_efficiency": FILE_LAYOUT_ZONE_EFFICIENCY_SQL,
    "file_layout_quality_impact": FILE_LAYOUT_QUALITY_IMPACT_SQL,
    "text_feed_typed_trips": TEXT_FEED_TYPED_TRIPS_SQL,
    "text_feed_parse_errors": TEXT_FEED_PARSE_ERRORS_SQL,
    "text_feed_trusted_trips": TEXT_FEED_TRUSTED_TRIPS_SQL,
    "unified_trip_sources": UNIFIED_TRIP_SOURCES_SQL,
    "zone_lookup_load": ZONE_LOOKUP_LOAD_SQL,
    "zone_lookup_issues": ZONE_LOOKUP_ISSUES_SQL,
    "reject_reasons_by_zone": REJECT_REASONS_BY_ZONE_SQL,
    "cleaning_stage_counts": CLEANING_STAGE_COUNTS_SQL,
    "scan_trips_year": RAW_SQL,
    "filter_year": RAW_SQL,
    "filter_time_order": FILTER_TIME_ORDER_SQL,
    "filter_positive": FILTER_POSITIVE_SQL,
    "filter_iqr": FILTER_IQR_SQL,
    "filter_iqr_chain": FILTER_IQR_CHAIN_SQL,
    "drop_missing": DROP_MISSING_SQL,
    "fill_defaults": FILL_DEFAULTS_SQL,
    "filter_caps": FILTER_CAPS_SQL,
    "filter_kpi_eligible": FILTER_KPI_ELIGIBLE_SQL,
    "filter_basic_validity": BASIC_VALID_TRIPS_SQL,
    "select_columns": SELECT_COLUMNS_SQL,
    "join_zone_lookup": JOIN_ZONE_LOOKUP_SQL,
    "row_counts": ROW_COUNTS_SQL,
    "revenue_total": REVENUE_TOTAL_SQL,
    "zone_kpis": ZONE_KPIS_SQL,
    "revenue_gross_vs_net": GROSS_VS_NET_REVENUE_SQL,
    "rank_profitability": RANK_PROFITABILITY_SQL,
    "rank_efficiency": RANK_EFFICIENCY_SQL,
    "sort_group_keys": SORT_GROUP_KEYS_SQL,
    "cast_timestamp_strict": CAST_TIMESTAMP_STRICT_SQL,
    "cast_int_key": CAST_INT_KEY_SQL,
    "pickup_hour": PICKUP_HOUR_SQL,
    "pickup_day_name": PICKUP_DAY_NAME_SQL,
    "trip_duration": TRIP_DURATION_SQL,
    "time_band": TIME_BAND_SQL,
    "fare_per_mile": FARE_PER_MILE_SQL,
    "fare_per_min": FARE_PER_MIN_SQL,
    "speed_mph": SPEED_MPH_SQL,
    "percent_removed": PERCENT_REMOVED_SQL,
    "format_report_values": FORMAT_REPORT_VALUES_SQL,
    "scan_parquet": SCAN_PARQUET_SQL,
    "rename_aliases": RENAME_ALIASES_SQL,
    "trusted_layer": TRUSTED_TRIPS_SQL,
    "refined_layer": REFINED_TRIPS_SQL,
}
