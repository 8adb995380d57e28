"""Expected-result SQL (DuckDB dialect) for the jobs over the stored tables.

Each statement states in plain SQL what a job computes, over views named after
the tables (``metrics_history``, ``cell_ratios``, ``ride_messages``); the tests
compare the Spark jobs with them.
"""

# Current row per key: newest INSERTION_TIME, ties merged by column maximum.
METRICS_LATEST_SQL = """
WITH newest AS (
  SELECT *, max(INSERTION_TIME) OVER (PARTITION BY "TIMESTAMP", CELL_ID, VEHICLE_MODEL) AS t
  FROM metrics_history
)
SELECT max(INSERTION_TIME) AS INSERTION_TIME, "TIMESTAMP", CELL_ID, VEHICLE_MODEL,
       max(FREE_DRIVER_COUNT) AS FREE_DRIVER_COUNT,
       max(APP_OPEN_COUNT_ZERO_VEHICLES) AS APP_OPEN_COUNT_ZERO_VEHICLES,
       max(APP_OPEN_COUNT_NONZERO_VEHICLES) AS APP_OPEN_COUNT_NONZERO_VEHICLES,
       max(TRIP_REQUEST_COUNT) AS TRIP_REQUEST_COUNT,
       max(DEMAND) AS DEMAND, max(SUPPLY) AS SUPPLY
FROM newest WHERE INSERTION_TIME = t
GROUP BY "TIMESTAMP", CELL_ID, VEHICLE_MODEL
"""

# One ratio per cell: smallest non-null ratio; every row of the cell counted.
RATIO_LOOKUP_SQL = """
SELECT CELL_ID, min(RATIO) AS RATIO, count(*) AS n_rows
FROM cell_ratios WHERE CELL_ID IS NOT NULL
GROUP BY CELL_ID HAVING min(RATIO) IS NOT NULL
"""

# Cells with several ratio rows or null ratios; a null cell is its own group.
RATIO_CONFLICTS_SQL = """
SELECT CELL_ID, count(*) AS n_rows, count(*) FILTER (WHERE RATIO IS NULL) AS n_null,
       min(RATIO) AS min_ratio, max(RATIO) AS max_ratio
FROM cell_ratios GROUP BY CELL_ID
HAVING count(*) >= 2 OR count(*) FILTER (WHERE RATIO IS NULL) > 0
"""

# Distinct stored rows with their number of copies.
HISTORY_COMPACTION_SQL = """
SELECT INSERTION_TIME, "TIMESTAMP", CELL_ID, VEHICLE_MODEL, FREE_DRIVER_COUNT,
       APP_OPEN_COUNT_ZERO_VEHICLES, APP_OPEN_COUNT_NONZERO_VEHICLES, TRIP_REQUEST_COUNT,
       DEMAND, SUPPLY, count(*) AS copies
FROM metrics_history
GROUP BY ALL
"""

# Message ids delivered more than once.
REDELIVERED_MESSAGES_SQL = """
SELECT msg_id, min(feed) AS feed, count(*) AS copies, count(DISTINCT value) AS distinct_bodies
FROM ride_messages GROUP BY msg_id HAVING count(*) >= 2
"""

# Trips per app open with a vehicle, per cell, over the current rows.
CONVERSION_RATIOS_SQL = f"""
WITH latest AS ({METRICS_LATEST_SQL})
SELECT CELL_ID,
       sum(coalesce(TRIP_REQUEST_COUNT, 0)) / sum(coalesce(APP_OPEN_COUNT_NONZERO_VEHICLES, 0)) AS RATIO
FROM latest GROUP BY CELL_ID
HAVING sum(coalesce(APP_OPEN_COUNT_NONZERO_VEHICLES, 0)) > 0
"""

# Current rows re-priced with the ratio table as it stands.
DEMAND_RECOMPUTE_LATEST_SQL = f"""
WITH latest AS ({METRICS_LATEST_SQL}),
     ratio AS ({RATIO_LOOKUP_SQL})
SELECT l."TIMESTAMP", l.CELL_ID, l.VEHICLE_MODEL,
       coalesce(l.FREE_DRIVER_COUNT, 0) AS FREE_DRIVER_COUNT,
       coalesce(l.APP_OPEN_COUNT_ZERO_VEHICLES, 0) AS APP_OPEN_COUNT_ZERO_VEHICLES,
       coalesce(l.APP_OPEN_COUNT_NONZERO_VEHICLES, 0) AS APP_OPEN_COUNT_NONZERO_VEHICLES,
       coalesce(l.TRIP_REQUEST_COUNT, 0) AS TRIP_REQUEST_COUNT,
       coalesce(l.TRIP_REQUEST_COUNT, 0) + coalesce(r.RATIO, 1.0) * coalesce(l.APP_OPEN_COUNT_ZERO_VEHICLES, 0) AS DEMAND,
       coalesce(l.FREE_DRIVER_COUNT, 0) AS SUPPLY,
       coalesce(r.RATIO, 1.0) AS RATIO,
       l.DEMAND AS old_demand
FROM latest l LEFT JOIN ratio r ON l.CELL_ID = r.CELL_ID
"""

# Merged revisions whose counts go down from the revision before them.
HISTORY_NON_MONOTONIC_SQL = """
WITH merged AS (
  SELECT "TIMESTAMP", CELL_ID, VEHICLE_MODEL, INSERTION_TIME,
         coalesce(max(FREE_DRIVER_COUNT), 0) AS f, coalesce(max(APP_OPEN_COUNT_ZERO_VEHICLES), 0) AS z,
         coalesce(max(APP_OPEN_COUNT_NONZERO_VEHICLES), 0) AS n, coalesce(max(TRIP_REQUEST_COUNT), 0) AS t
  FROM metrics_history GROUP BY "TIMESTAMP", CELL_ID, VEHICLE_MODEL, INSERTION_TIME
), ordered AS (
  SELECT *, lag(INSERTION_TIME) OVER w AS prev_time, lag(f) OVER w AS pf, lag(z) OVER w AS pz,
         lag(n) OVER w AS pn, lag(t) OVER w AS pt
  FROM merged
  WINDOW w AS (PARTITION BY "TIMESTAMP", CELL_ID, VEHICLE_MODEL ORDER BY INSERTION_TIME)
)
SELECT "TIMESTAMP", CELL_ID, VEHICLE_MODEL, INSERTION_TIME, prev_time
FROM ordered WHERE prev_time IS NOT NULL AND (f < pf OR z < pz OR n < pn OR t < pt)
"""
