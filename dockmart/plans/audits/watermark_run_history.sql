WITH marks AS (
    SELECT run_at, (SELECT greatest(max(change_ts), TIMESTAMP '1900-01-01') FROM stock_movements
                    WHERE landed_ts < run_at) AS mark_after
    FROM generate_series(TIMESTAMP '2025-07-14', TIMESTAMP '2025-09-15', INTERVAL 1 HOUR) AS clock(run_at)
), runs AS (
    SELECT run_at, lag(mark_after, 1, TIMESTAMP '1900-01-01') OVER (ORDER BY run_at) AS mark_before, mark_after
    FROM marks
), slices AS (
    SELECT run_at, run_at = min(run_at) OVER (PARTITION BY movement_id) AS first_time
    FROM runs JOIN ${movements} ON landed_ts < run_at AND change_ts >= mark_before - INTERVAL 4 HOUR
)
SELECT runs.*, count(first_time) AS taken, count(*) FILTER (first_time) AS first_taken,
       count(*) FILTER (NOT first_time) AS reread
FROM runs LEFT JOIN slices USING (run_at)
GROUP BY ALL
