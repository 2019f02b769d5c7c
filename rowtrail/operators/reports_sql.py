"""Reference SQL (DuckDB dialect) for the store reports, used to test them."""

COUNT_RECORDS_SQL = """
SELECT dag_id, run_id, count(DISTINCT record_key) AS records
FROM captures GROUP BY dag_id, run_id
"""

KEY_FIELD_SQL = """
SELECT dag_id, run_id,
       arg_min(record_key_field, row(-n, record_key_field)) FILTER (WHERE record_key_field IS NOT NULL) AS key_field
FROM (
  SELECT dag_id, run_id, record_key_field, count(*) AS n
  FROM captures GROUP BY dag_id, run_id, record_key_field
)
GROUP BY dag_id, run_id
"""

RECORDS_REPORT_SQL = """
WITH per_task AS (
  SELECT dag_id, run_id, record_key, task_id, max(row_ordinal) + 1 AS rows
  FROM captures WHERE direction = 'out' AND record_key IS NOT NULL
  GROUP BY dag_id, run_id, record_key, task_id
),
fanned AS (
  SELECT dag_id, run_id, count(*) FILTER (WHERE max_rows > 1) AS fanned_records
  FROM (SELECT dag_id, run_id, record_key, max(rows) AS max_rows FROM per_task GROUP BY ALL)
  GROUP BY dag_id, run_id
),
kf AS (
""" + KEY_FIELD_SQL + """
),
cr AS (
""" + COUNT_RECORDS_SQL + """
)
SELECT cr.dag_id, cr.run_id, kf.key_field, cr.records AS total_records,
       coalesce(fanned.fanned_records, 0) AS fanned_records
FROM cr JOIN kf USING (dag_id, run_id) LEFT JOIN fanned USING (dag_id, run_id)
"""

HOT_RECORDS_SQL = """
SELECT dag_id, record_key, cells, runs, rank::INT AS rank
FROM (
  SELECT dag_id, record_key, count(*) AS cells, count(DISTINCT run_id) AS runs,
         row_number() OVER (PARTITION BY dag_id ORDER BY count(*) DESC, record_key) AS rank
  FROM captures WHERE record_key IS NOT NULL
  GROUP BY dag_id, record_key
)
WHERE rank <= 10
"""

STALE_ORDINALS_SQL = """
WITH cells AS (SELECT * FROM captures WHERE record_key IS NOT NULL),
latest AS (
  SELECT dag_id, run_id, record_key, task_id, direction,
         arg_max(capture_id, row(captured_at, capture_id)) AS latest,
         count(DISTINCT capture_id) AS batches
  FROM cells GROUP BY dag_id, run_id, record_key, task_id, direction
),
stale AS (
  SELECT c.dag_id, c.run_id, c.record_key, c.task_id, c.direction, c.row_ordinal
  FROM cells c JOIN latest l USING (dag_id, run_id, record_key, task_id, direction)
  GROUP BY c.dag_id, c.run_id, c.record_key, c.task_id, c.direction, c.row_ordinal
  HAVING NOT bool_or(c.capture_id = l.latest)
)
SELECT s.dag_id, s.run_id, s.record_key, s.task_id, s.direction,
       list_sort(list(s.row_ordinal)) AS stale_ordinals, any_value(l.batches) AS batches
FROM stale s JOIN latest l USING (dag_id, run_id, record_key, task_id, direction)
GROUP BY s.dag_id, s.run_id, s.record_key, s.task_id, s.direction
"""

CAPTURE_QUALITY_AUDIT_SQL = """
WITH d AS (
  SELECT *, count(*) AS n FROM captures GROUP BY ALL
)
SELECT dag_id, run_id, task_id, direction,
       sum(n)::BIGINT AS cells,
       count(DISTINCT capture_id) AS batches,
       sum(n - 1)::BIGINT AS repeated_cells,
       coalesce(sum(n) FILTER (WHERE record_key IS NULL), 0)::BIGINT AS null_key_cells,
       coalesce(sum(n) FILTER (WHERE value IS NULL), 0)::BIGINT AS null_value_cells,
       count(DISTINCT capture_id) > 1 AS retried
FROM d GROUP BY dag_id, run_id, task_id, direction
"""

CAPTURE_VOLUME_BY_STEP_SQL = """
SELECT dag_id, task_id, direction, count(DISTINCT run_id) AS runs,
       count(DISTINCT record_key) AS records, count(*) AS cells,
       coalesce(sum(length(value)), 0)::BIGINT AS value_chars
FROM captures GROUP BY dag_id, task_id, direction
"""

RETRIED_STEP_TIMELINE_SQL = """
WITH b AS (
  SELECT dag_id, run_id, task_id, direction, capture_id, min(captured_at) AS captured_at,
         count(DISTINCT row(record_key, row_ordinal)) AS rows, count(*) AS cells
  FROM captures GROUP BY dag_id, run_id, task_id, direction, capture_id
)
SELECT dag_id, run_id, task_id, direction, capture_id,
       row_number() OVER (PARTITION BY dag_id, run_id, task_id, direction
                          ORDER BY captured_at NULLS LAST, capture_id)::INT AS batch_no,
       captured_at, rows, cells
FROM b
QUALIFY count(*) OVER (PARTITION BY dag_id, run_id, task_id, direction) > 1
"""

SHARED_KEYS_ACROSS_JOBS_SQL = """
SELECT record_key, list_sort(list(DISTINCT dag_id)) AS dags,
       count(DISTINCT row(dag_id, run_id)) AS runs, count(*) AS cells
FROM captures WHERE record_key IS NOT NULL
GROUP BY record_key HAVING count(DISTINCT dag_id) > 1
"""
