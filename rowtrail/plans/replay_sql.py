"""Reference SQL (DuckDB dialect) for the replay checks, used to test them."""

from rowtrail.operators.trace_sql import RECORD_TASKS_CTE

_REPLAY_TASKS = RECORD_TASKS_CTE.replace(
    "SELECT * FROM captures WHERE record_key IS NOT NULL",
    "SELECT * FROM captures WHERE record_key IS NOT NULL AND starts_with(run_id, 'replay__')",
)

REPLAY_REGRESSION_SQL = _REPLAY_TASKS + """,
started AS (
  SELECT dag_id, run_id, min(captured_at) AS started_at
  FROM captures WHERE starts_with(run_id, 'replay__') GROUP BY dag_id, run_id
),
holding AS (
  SELECT k.dag_id, k.record_key, arg_max(k.run_id, row(s.started_at, k.run_id)) AS run_id
  FROM (SELECT DISTINCT dag_id, run_id, record_key FROM cells) k
  JOIN started s USING (dag_id, run_id)
  GROUP BY k.dag_id, k.record_key
)
SELECT e.dag_id, e.record_key, e.field_name, h.run_id, e.row_counts AS expected_row_counts,
       list_transform(s.row_counts, lambda x: x::INT) AS actual_row_counts,
       e.expected_value, f.value AS actual_value,
       coalesce(h.run_id IS NOT NULL
                AND list_transform(s.row_counts, lambda x: x::INT) = e.row_counts
                AND f.value IS NOT DISTINCT FROM e.expected_value, false) AS passed
FROM replay_expectations e
LEFT JOIN holding h ON h.dag_id = e.dag_id AND h.record_key = e.record_key
LEFT JOIN summary s ON s.dag_id = e.dag_id AND s.run_id = h.run_id AND s.record_key = e.record_key
LEFT JOIN firsts f ON f.dag_id = e.dag_id AND f.run_id = h.run_id AND f.record_key = e.record_key
                  AND f.task_id = s.last_task AND f.field_name = e.field_name
"""
