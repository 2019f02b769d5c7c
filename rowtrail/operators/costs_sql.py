"""Reference SQL (DuckDB dialect) for the cost reports, used to test them."""

STEP_COST_PER_RUN_SQL = """
WITH lines AS (
  SELECT DISTINCT timing_id, dag_id, run_id, task_id, attempt, phase,
         CASE WHEN ended_at >= started_at THEN epoch_us(ended_at) - epoch_us(started_at) END AS us
  FROM step_timings
),
steps AS (
  SELECT dag_id, run_id, task_id, count(DISTINCT attempt) AS attempts,
         coalesce(sum(us) FILTER (WHERE phase = 'step'), 0) / 1e6 AS step_seconds,
         coalesce(sum(us) FILTER (WHERE phase IN ('capture_in', 'capture_out')), 0) / 1e6 AS capture_seconds
  FROM lines GROUP BY ALL
),
stored AS (SELECT dag_id, run_id, task_id, count(*) AS cells FROM captures GROUP BY ALL)
SELECT s.*, coalesce(c.cells, 0) AS cells,
       CASE WHEN step_seconds + capture_seconds > 0
            THEN capture_seconds / (step_seconds + capture_seconds) END AS capture_share
FROM steps s LEFT JOIN stored c USING (dag_id, run_id, task_id)
"""

REPLAY_COST_SQL = """
WITH logged AS (SELECT DISTINCT replay_id, dag_id, status, created_at FROM replays)
SELECT r.replay_id, r.dag_id, r.status, r.created_at,
       (SELECT (epoch_us(max(ended_at)) - epoch_us(min(started_at))) / 1e6 FROM step_timings t
        WHERE t.dag_id = r.dag_id AND t.run_id = r.replay_id) AS duration_seconds,
       (SELECT count(*) FROM captures c WHERE c.dag_id = r.dag_id AND c.run_id = r.replay_id) AS cells,
       (SELECT count(DISTINCT record_key) FROM captures c
        WHERE c.dag_id = r.dag_id AND c.run_id = r.replay_id) AS records
FROM logged r
"""
