"""Reference SQL (DuckDB dialect) for the history of values and runs, used to test it."""

from rowtrail.operators.trace_sql import RECORD_TASKS_CTE

FINAL_VALUE_ORIGIN_SQL = RECORD_TASKS_CTE + """
, finals AS (
  SELECT s.dag_id, s.run_id, s.record_key, f.field_name, f.value
  FROM summary s JOIN firsts f
    ON f.dag_id = s.dag_id AND f.run_id = s.run_id AND f.record_key = s.record_key
   AND f.task_id = s.last_task
),
steps AS (
  SELECT f.*, t.task_id, t.task_pos, list_contains(t.out_fields, f.field_name) AS has_field,
         v.field_name IS NOT NULL AND v.value IS NOT DISTINCT FROM f.value AS holds
  FROM finals f
  JOIN shape t USING (dag_id, run_id, record_key)
  LEFT JOIN firsts v
    ON v.dag_id = f.dag_id AND v.run_id = f.run_id AND v.record_key = f.record_key
   AND v.task_id = t.task_id AND v.field_name = f.field_name
),
marked AS (
  SELECT *, max(task_pos) FILTER (WHERE NOT holds)
              OVER (PARTITION BY dag_id, run_id, record_key, field_name) AS last_unlike
  FROM steps
)
SELECT dag_id, run_id, record_key, field_name, any_value(value) AS value,
       arg_min(task_id, task_pos) FILTER (WHERE has_field) AS first_task,
       arg_min(task_id, task_pos) FILTER (WHERE task_pos > coalesce(last_unlike, 0)) AS set_by
FROM marked
GROUP BY dag_id, run_id, record_key, field_name
"""
