"""DuckDB reference SQL for the run log queries."""

_RUNS = """
runs AS (
    SELECT * REPLACE (upper(trim(status, ' ')) AS status) FROM run_log
    QUALIFY log_id = max(log_id) OVER (PARTITION BY job_name, layer, entity, run_start))"""

STEP_SUMMARY = f"""
WITH {_RUNS}
SELECT job_name, layer, entity, count(*) AS run_count,
    count(*) FILTER (status = 'SUCCESS') AS success_count,
    count(*) FILTER (status = 'FAILED') AS failed_count,
    run_count - success_count - failed_count AS other_count,
    coalesce(sum(rows_processed) FILTER (status = 'SUCCESS'), 0)::BIGINT AS rows_processed,
    avg((epoch_us(run_end) - epoch_us(run_start)) / 1e6)
        FILTER (status = 'SUCCESS' AND run_end >= run_start) AS avg_seconds,
    max(run_end) FILTER (status = 'SUCCESS') AS last_success_end,
    last(status ORDER BY run_start) AS last_status
FROM runs GROUP BY job_name, layer, entity"""

NIGHTLY_RUN_SUMMARY = f"""
WITH {_RUNS},
tries AS (
    SELECT *, run_start::DATE AS run_date, min(run_end) FILTER (status = 'SUCCESS') OVER (
        PARTITION BY job_name, layer, entity, run_start::DATE) AS done_at
    FROM runs)
SELECT job_name, run_date, min(run_start) AS started_at,
    count(DISTINCT (layer, entity)) AS step_count, count(*) AS try_count,
    count(DISTINCT (layer, entity)) FILTER (done_at IS NULL) AS open_steps,
    coalesce(sum(epoch_us(run_end) - epoch_us(run_start))
        FILTER (status = 'FAILED' AND run_end >= run_start), 0) / 1e6 AS lost_seconds,
    if(open_steps = 0, max(done_at), NULL) AS completed_at
FROM tries GROUP BY job_name, run_date"""

OUTAGES = f"""
WITH {_RUNS},
decided AS (
    SELECT *, lead(status) OVER w AS next_status, lead(run_end) OVER w AS next_end,
        row_number() OVER w - row_number() OVER (
            PARTITION BY job_name, layer, entity, status ORDER BY run_start) AS island
    FROM runs WHERE status IN ('SUCCESS', 'FAILED')
    WINDOW w AS (PARTITION BY job_name, layer, entity ORDER BY run_start))
SELECT job_name, layer, entity, min(run_start) AS started_at, count(*) AS failed_runs,
    first(error_message ORDER BY run_start) AS first_error,
    last(next_status ORDER BY run_start) IS NULL AS is_open,
    last(next_end ORDER BY run_start) AS recovered_at
FROM decided WHERE status = 'FAILED' GROUP BY job_name, layer, entity, island"""

DEPENDENCY_VIOLATIONS = """
SELECT log_id, upstream_entity, job_name, layer, entity, run_start
FROM (SELECT *, unnest(['orders', 'events']) AS upstream_entity FROM run_log) r
WHERE layer IN ('silver', 'gold') AND NOT EXISTS (
    SELECT 1 FROM run_log u
    WHERE u.job_name = r.job_name AND u.entity = r.upstream_entity
        AND u.layer = if(r.layer = 'gold', 'silver', 'bronze')
        AND u.run_start::DATE = r.run_start::DATE
        AND upper(trim(u.status, ' ')) = 'SUCCESS' AND u.run_end <= r.run_start)"""

VOLUME_ANOMALIES = """
WITH daily AS (
    SELECT job_name, layer, entity, run_start::DATE AS run_date, rows_processed FROM run_log
    WHERE upper(trim(status, ' ')) = 'SUCCESS' AND rows_processed IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY job_name, layer, entity, run_date ORDER BY run_start DESC, log_id DESC)),
judged AS (
    SELECT *, quantile_disc(rows_processed, 0.5) OVER w AS usual_rows FROM daily
    WINDOW w AS (
        PARTITION BY job_name, layer, entity ORDER BY run_date
        ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER w = 7)
SELECT *, CASE
    WHEN 2 * rows_processed < usual_rows THEN 'low'
    WHEN rows_processed > 2 * usual_rows THEN 'high' END AS anomaly
FROM judged WHERE anomaly IS NOT NULL"""
