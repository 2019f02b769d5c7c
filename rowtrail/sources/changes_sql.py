"""DuckDB SQL that states what the change store holds, by comparing whole sides."""

CAPTURE_CHANGE_LOG_SQL = """
WITH cells AS (
  SELECT dag_id, run_id, task_id, direction, record_key, row_ordinal, field_name,
         last(value ORDER BY captured_at, capture_id) AS value
  FROM captures GROUP BY ALL
), tasks AS (
  SELECT dag_id, run_id, task_id, min(captured_at) AS first_seen FROM captures GROUP BY ALL
), sides AS (
  SELECT s.*, row_number() OVER (PARTITION BY dag_id, run_id ORDER BY first_seen, task_id, direction) AS pos
  FROM (SELECT DISTINCT dag_id, run_id, task_id, direction FROM captures) s JOIN tasks USING (dag_id, run_id, task_id)
), placed AS (
  SELECT * FROM cells JOIN sides USING (dag_id, run_id, task_id, direction)
), compared AS (
  SELECT coalesce(a.dag_id, b.dag_id) AS dag_id, coalesce(a.run_id, b.run_id) AS run_id,
         coalesce(a.pos, b.pos + 1) AS pos,
         CASE WHEN a.pos IS NULL THEN b.record_key ELSE a.record_key END AS record_key,
         coalesce(a.row_ordinal, b.row_ordinal) AS row_ordinal, coalesce(a.field_name, b.field_name) AS field_name,
         CASE WHEN a.pos IS NULL THEN 'gone' ELSE 'set' END AS change, a.value
  FROM placed a FULL JOIN placed b
    ON a.dag_id = b.dag_id AND a.run_id = b.run_id AND a.pos = b.pos + 1 AND a.row_ordinal = b.row_ordinal
   AND a.field_name = b.field_name AND coalesce('k' || a.record_key, '') = coalesce('k' || b.record_key, '')
  WHERE a.pos IS NULL OR b.pos IS NULL OR a.value IS DISTINCT FROM b.value
)
SELECT dag_id, run_id, record_key, task_id, direction, row_ordinal, field_name, change, value
FROM compared JOIN sides USING (dag_id, run_id, pos)
"""
