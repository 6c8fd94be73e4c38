"""Reference SQL (DuckDB dialect) stating what the flight reports return.

Model outputs (coefficients, scores and their evaluation) are not stated
here; the split and the feature list are, since both are exact.
"""

_HUBS = "('KRV', 'MZT', 'BQL', 'DOV', 'NXA', 'PEL', 'RUK', 'SAF', 'TOB', 'WIG', 'HAX')"

_CLEAN_CTE = """
flights_clean AS (
  SELECT flight_id, flight_date, carrier, origin, dest, month, day_of_week, sched_dep_hour, distance_miles,
         delayed_15min,
         CASE WHEN dep_delay_minutes < 0 THEN 0.0 WHEN dep_delay_minutes > 300 THEN 300.0
              ELSE dep_delay_minutes END AS dep_delay_minutes,
         ingested_at,
         CASE WHEN distance_miles > 0 AND distance_miles <= 500 THEN '<=500'
              WHEN distance_miles > 500 AND distance_miles <= 1000 THEN '501-1000'
              WHEN distance_miles > 1000 AND distance_miles <= 1500 THEN '1001-1500'
              WHEN distance_miles > 1500 AND distance_miles <= 2000 THEN '1501-2000'
              WHEN distance_miles > 2000 AND distance_miles <= 10000 THEN '>2000' END AS distance_bin,
         CASE WHEN sched_dep_hour > 0 AND sched_dep_hour <= 6 THEN '0-5'
              WHEN sched_dep_hour > 6 AND sched_dep_hour <= 9 THEN '6-8'
              WHEN sched_dep_hour > 9 AND sched_dep_hour <= 12 THEN '9-11'
              WHEN sched_dep_hour > 12 AND sched_dep_hour <= 15 THEN '12-14'
              WHEN sched_dep_hour > 15 AND sched_dep_hour <= 18 THEN '15-17'
              WHEN sched_dep_hour > 18 AND sched_dep_hour <= 24 THEN '18-23' END AS hour_bin
  FROM (SELECT DISTINCT * FROM flights)
  WHERE NOT (origin IS NOT NULL AND dest IS NOT NULL AND origin = dest)
)"""

_SPLIT_CTE = _CLEAN_CTE + """,
model_rows AS (
  SELECT *, CAST('0x' || substr(md5('1337|' || CAST(flight_id AS VARCHAR)), 1, 13) AS BIGINT)
              / 4503599627370496.0 AS u
  FROM flights_clean
  WHERE carrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL AND month IS NOT NULL
    AND day_of_week IS NOT NULL AND sched_dep_hour IS NOT NULL AND distance_miles IS NOT NULL
),
cls AS (SELECT delayed_15min, count(*) AS n FROM model_rows GROUP BY 1),
tot AS (SELECT sum(n) AS n, CAST(ceil(0.25 * sum(n)) AS BIGINT) AS t FROM cls),
q AS (SELECT c.delayed_15min, (tot.t * c.n) // tot.n AS base, (tot.t * c.n) % tot.n AS rem, tot.t FROM cls c, tot),
quota AS (
  SELECT delayed_15min,
         base + CASE WHEN row_number() OVER (ORDER BY rem DESC, delayed_15min) <= t - sum(base) OVER () THEN 1 ELSE 0 END
           AS quota
  FROM q
),
ranked AS (
  SELECT m.*, row_number() OVER (PARTITION BY m.delayed_15min ORDER BY m.u, m.flight_id) AS rk FROM model_rows m
),
flights_split AS (
  SELECT r.*, CASE WHEN r.rk <= quota.quota THEN 'test' ELSE 'train' END AS split
  FROM ranked r JOIN quota ON quota.delayed_15min = r.delayed_15min
)"""

FLIGHTS_CLEAN = "WITH" + _CLEAN_CTE + "\nSELECT * FROM flights_clean"

_COLS = [
    "flight_id", "flight_date", "carrier", "origin", "dest", "month", "day_of_week", "sched_dep_hour",
    "distance_miles", "delayed_15min", "dep_delay_minutes", "ingested_at", "distance_bin", "hour_bin",
]
_DOUBLES = {"distance_miles", "dep_delay_minutes"}

FLIGHTS_NULL_PROFILE = "WITH" + _CLEAN_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count_if({c} IS NULL"
    + (f" OR isnan({c})" if c in _DOUBLES else "")
    + ") AS BIGINT) AS missing FROM flights_clean"
    for c in _COLS
)

DELAY_RATE_BY_CARRIER = "WITH" + _CLEAN_CTE + """
SELECT carrier, CAST(count(*) AS BIGINT) AS flights, avg(delayed_15min) AS delay_rate
FROM flights_clean WHERE carrier IS NOT NULL GROUP BY carrier
"""

DELAY_RATE_BY_WEEKDAY = "WITH" + _CLEAN_CTE + """
SELECT day_of_week, carrier, CAST(count(*) AS BIGINT) AS flights, avg(delayed_15min) AS delay_rate,
       avg(dep_delay_minutes) AS avg_dep_delay
FROM flights_clean WHERE carrier IS NOT NULL GROUP BY day_of_week, carrier
"""

ORIGIN_SUMMARY = "WITH" + _CLEAN_CTE + """
SELECT origin, CAST(count(*) AS BIGINT) AS flights, avg(delayed_15min) AS delay_rate,
       avg(dep_delay_minutes) AS avg_dep_delay
FROM flights_clean WHERE origin IS NOT NULL GROUP BY origin
"""

TOP_DELAY_ORIGINS = "WITH" + _CLEAN_CTE + """,
r AS (SELECT origin, avg(delayed_15min) AS delay_rate FROM flights_clean WHERE origin IS NOT NULL GROUP BY origin)
SELECT CAST(row_number() OVER (ORDER BY delay_rate DESC, origin) AS INTEGER) AS position, origin, delay_rate
FROM r ORDER BY position LIMIT 15
"""

DELAY_RATE_MATRIX = "WITH" + _CLEAN_CTE + "\nSELECT hour_bin, " + ", ".join(
    f"avg(CASE WHEN carrier = '{c}' THEN delayed_15min END) AS {c}"
    for c in ("QJ", "XR", "VB", "ZN", "KU", "TL", "HP", "YW")
) + "\nFROM flights_clean WHERE hour_bin IS NOT NULL GROUP BY hour_bin"

DELAY_RATE_BY_ROUTE = "WITH" + _CLEAN_CTE + """
SELECT origin, dest, CAST(count(*) AS BIGINT) AS flights, avg(delayed_15min) AS delay_rate,
       avg(dep_delay_minutes) AS avg_dep_delay, avg(distance_miles) AS avg_distance
FROM flights_clean WHERE origin IS NOT NULL AND dest IS NOT NULL GROUP BY origin, dest
"""

DELAY_RATE_BY_BINS = "WITH" + _CLEAN_CTE + """
SELECT distance_bin, hour_bin, CAST(count(*) AS BIGINT) AS flights, avg(delayed_15min) AS delay_rate
FROM flights_clean WHERE distance_bin IS NOT NULL AND hour_bin IS NOT NULL GROUP BY 1, 2
"""

CARRIER_MONTH_DELAY_RANK = "WITH" + _CLEAN_CTE + """,
per AS (
  SELECT month, carrier, count(*) AS flights, avg(delayed_15min) AS delay_rate
  FROM flights_clean WHERE carrier IS NOT NULL GROUP BY 1, 2
)
SELECT month, carrier, CAST(flights AS BIGINT) AS flights, delay_rate,
       CAST(rank() OVER (PARTITION BY month ORDER BY delay_rate DESC) AS INTEGER) AS month_rank,
       flights / sum(flights) OVER (PARTITION BY month) AS carrier_share
FROM per
"""

DELAY_RISK_SCORE = f"""
SELECT flight_id,
       least(greatest(CAST(0.12 AS DOUBLE)
         * (CAST(0.6 AS DOUBLE) + (month - 1) * CAST(0.8 AS DOUBLE) / CAST(11.0 AS DOUBLE))
         * CASE WHEN origin IN {_HUBS} THEN CAST(1.15 AS DOUBLE) ELSE CAST(0.95 AS DOUBLE) END
         * CASE WHEN sched_dep_hour BETWEEN 15 AND 21 THEN CAST(1.25 AS DOUBLE) ELSE CAST(1.0 AS DOUBLE) END
         * CASE WHEN distance_miles > 1500 THEN CAST(1.15 AS DOUBLE) ELSE CAST(1.0 AS DOUBLE) END,
         CAST(0.02 AS DOUBLE)), CAST(0.65 AS DOUBLE)) AS risk_score
FROM (SELECT DISTINCT * FROM flights)
"""

FLIGHTS_STRATIFIED_SPLIT = "WITH" + _SPLIT_CTE + "\nSELECT flight_id, delayed_15min, split FROM flights_split"

FLIGHT_FEATURE_NAMES = "WITH" + _SPLIT_CTE + """,
train AS (SELECT * FROM flights_split WHERE split = 'train')
SELECT DISTINCT 'carrier_' || carrier AS feature, 'indicator' AS kind FROM train
UNION ALL SELECT DISTINCT 'origin_' || origin, 'indicator' FROM train
UNION ALL SELECT DISTINCT 'dest_' || dest, 'indicator' FROM train
UNION ALL SELECT DISTINCT 'month_' || CAST(month AS VARCHAR), 'indicator' FROM train
UNION ALL SELECT DISTINCT 'day_of_week_' || CAST(day_of_week AS VARCHAR), 'indicator' FROM train
UNION ALL SELECT 'sched_dep_hour', 'numeric'
UNION ALL SELECT 'distance_miles', 'numeric'
"""

_REASON = r"lower(regexp_replace(cancellation_reason, '[\t\n\x0B\f\r\x{85}\p{Z}]+', ' ', 'g'))"

CANCELLATION_REASONS = "WITH" + _CLEAN_CTE + f""",
j AS (
  SELECT f.month, c.cancelled, nullif(trim({_REASON}), '') AS reason
  FROM flights_clean f JOIN flight_cancellations c ON c.flight_id = f.flight_id
),
t AS (SELECT month, count(*) AS flights, count_if(cancelled) AS gone FROM j GROUP BY month)
SELECT j.month, j.reason, CAST(count(*) AS BIGINT) AS cancelled,
       count(*) / any_value(t.gone) AS reason_share, count(*) / any_value(t.flights) AS cancellation_rate
FROM j JOIN t ON t.month = j.month WHERE j.cancelled GROUP BY j.month, j.reason
"""
