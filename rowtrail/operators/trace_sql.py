"""Reference SQL (DuckDB dialect) for the trace operators, used to test them.

Each constant reads a view named ``captures`` and states, in plain SQL with window
functions, what the matching operator in ``trace.py`` returns. The operators do not
use this text; tests run it in DuckDB and compare results row by row.
"""

# Shared definitions: keyed cells, side shapes, run task order, first out rows and
# the per-record-task shape with the look-back to the previous record task.
RECORD_TASKS_CTE = """
WITH cells AS (
  SELECT * FROM captures WHERE record_key IS NOT NULL
),
sides AS (
  SELECT dag_id, run_id, record_key, task_id, direction,
         count(DISTINCT row_ordinal) AS n_rows,
         list_sort(list(DISTINCT field_name)) AS fields
  FROM cells
  GROUP BY dag_id, run_id, record_key, task_id, direction
),
torder AS (
  SELECT dag_id, run_id, task_id,
         row_number() OVER (PARTITION BY dag_id, run_id ORDER BY min(captured_at), task_id) AS task_pos
  FROM cells
  GROUP BY dag_id, run_id, task_id
),
firsts AS (
  SELECT dag_id, run_id, record_key, task_id, field_name, value, field_pos
  FROM (
    SELECT *,
           min(row_ordinal) OVER (PARTITION BY dag_id, run_id, record_key, task_id) AS first_ordinal,
           row_number() OVER (
             PARTITION BY dag_id, run_id, record_key, task_id, row_ordinal, field_name
             ORDER BY captured_at DESC, capture_id DESC) AS latest
    FROM cells
    WHERE direction = 'out'
  )
  WHERE row_ordinal = first_ordinal AND latest = 1
),
rt0 AS (
  SELECT s.dag_id, s.run_id, s.record_key, s.task_id, o.task_pos,
         max(s.n_rows) FILTER (WHERE s.direction = 'out') AS out_rows,
         max(s.n_rows) FILTER (WHERE s.direction = 'in') AS in_rows,
         any_value(s.fields) FILTER (WHERE s.direction = 'out') AS out_f,
         any_value(s.fields) FILTER (WHERE s.direction = 'in') AS in_f
  FROM sides s JOIN torder o USING (dag_id, run_id, task_id)
  GROUP BY s.dag_id, s.run_id, s.record_key, s.task_id, o.task_pos
),
rt1 AS (
  SELECT *,
         coalesce(out_rows, 0) AS rows_out,
         coalesce(out_f, []::VARCHAR[]) AS out_fields,
         lag(coalesce(out_rows, 0)) OVER w AS prev_out,
         lag(coalesce(out_f, []::VARCHAR[])) OVER w AS prev_fields,
         lag(task_id) OVER w AS prev_task
  FROM rt0
  WINDOW w AS (PARTITION BY dag_id, run_id, record_key ORDER BY task_pos)
),
rt AS (
  SELECT *,
         CASE WHEN coalesce(in_rows, 0) > 0 THEN in_rows
              WHEN prev_out > 0 THEN prev_out END AS rows_in,
         CASE WHEN coalesce(in_rows, 0) > 0 THEN in_f
              ELSE coalesce(prev_fields, []::VARCHAR[]) END AS in_fields
  FROM rt1
),
shape AS (
  SELECT dag_id, run_id, record_key, task_id, task_pos, rows_in, rows_out, prev_task,
         out_fields, coalesce(prev_fields, []::VARCHAR[]) AS prev_fields,
         CASE WHEN len(in_fields) > 0
              THEN list_sort(list_filter(out_fields, lambda f: NOT list_contains(in_fields, f)))
              ELSE []::VARCHAR[] END AS fields_added,
         CASE WHEN len(in_fields) > 0
              THEN list_sort(list_filter(in_fields, lambda f: NOT list_contains(out_fields, f)))
              ELSE []::VARCHAR[] END AS fields_dropped,
         coalesce(rows_in IS NOT NULL AND rows_out > rows_in, false) AS fans_out
  FROM rt
),
pairs AS (
  SELECT s.dag_id, s.run_id, s.record_key, s.task_id, s.prev_task, u.field_name
  FROM shape s, unnest(s.out_fields) AS u(field_name)
  WHERE s.prev_task IS NOT NULL AND list_contains(s.prev_fields, u.field_name)
),
changes AS (
  SELECT p.dag_id, p.run_id, p.record_key, p.task_id, p.field_name
  FROM pairs p
  LEFT JOIN firsts a
    ON a.dag_id = p.dag_id AND a.run_id = p.run_id AND a.record_key = p.record_key
   AND a.task_id = p.task_id AND a.field_name = p.field_name
  LEFT JOIN firsts b
    ON b.dag_id = p.dag_id AND b.run_id = p.run_id AND b.record_key = p.record_key
   AND b.task_id = p.prev_task AND b.field_name = p.field_name
  WHERE a.value IS DISTINCT FROM b.value
),
summary AS (
  SELECT dag_id, run_id, record_key,
         list(rows_out ORDER BY task_pos) AS row_counts,
         coalesce(list(task_id ORDER BY task_pos) FILTER (WHERE fans_out), []::VARCHAR[]) AS breaks,
         arg_max(task_id, task_pos) AS last_task
  FROM shape
  GROUP BY dag_id, run_id, record_key
)
"""

#: The same with tasks ordered by all cells of the run, those without a key included.
WHOLE_RUN_ORDER_CTE = RECORD_TASKS_CTE.replace(
    "  FROM cells\n  GROUP BY dag_id, run_id, task_id\n", "  FROM captures\n  GROUP BY dag_id, run_id, task_id\n"
)

SHAPE_STRIP_SQL = WHOLE_RUN_ORDER_CTE + """
SELECT dag_id, run_id, record_key, task_id, task_pos::INT AS task_pos, rows_in::INT AS rows_in,
       rows_out::INT AS rows_out, fields_added, fields_dropped, fans_out
FROM shape
"""

CHANGED_FIELDS_SQL = RECORD_TASKS_CTE + """
SELECT s.dag_id, s.run_id, s.record_key, s.task_id, s.task_pos::INT AS task_pos,
       coalesce(c.changed, []::VARCHAR[]) AS changed
FROM shape s
LEFT JOIN (
  SELECT dag_id, run_id, record_key, task_id, list_sort(list(field_name)) AS changed
  FROM changes GROUP BY dag_id, run_id, record_key, task_id
) c USING (dag_id, run_id, record_key, task_id)
"""

ROW_COUNTS_SQL = RECORD_TASKS_CTE + """
SELECT dag_id, run_id, record_key, list_transform(row_counts, lambda x: x::INT) AS row_counts
FROM summary
"""

BREAKS_SQL = RECORD_TASKS_CTE + """
SELECT dag_id, run_id, record_key, breaks FROM summary
"""

FINAL_VALUES_SQL = RECORD_TASKS_CTE + """
SELECT f.dag_id, f.run_id, f.record_key, f.field_name, f.value
FROM summary s
JOIN firsts f
  ON f.dag_id = s.dag_id AND f.run_id = s.run_id AND f.record_key = s.record_key
 AND f.task_id = s.last_task
"""

DROPPED_RECORDS_SQL = RECORD_TASKS_CTE + """
SELECT dag_id, run_id, record_key, task_id, rows_in::INT AS rows_in
FROM shape WHERE rows_in IS NOT NULL AND rows_out = 0
"""

FANOUT_BY_TASK_SQL = RECORD_TASKS_CTE + """
SELECT dag_id, run_id, task_id, count(*) AS fanned_records,
       list_sort(list(record_key)) AS record_keys
FROM shape WHERE fans_out
GROUP BY dag_id, run_id, task_id
"""

FIELD_CHANGE_SUMMARY_SQL = RECORD_TASKS_CTE + """
SELECT dag_id, run_id, task_id, field_name, count(*) AS records_changed
FROM changes
GROUP BY dag_id, run_id, task_id, field_name
"""

TRACE_VERDICT_SQL = RECORD_TASKS_CTE + """
SELECT dag_id, run_id, record_key,
       CASE WHEN len(breaks) > 0
            THEN 'Row count changed at ' || array_to_string(breaks, ', ') || ' ('
                 || array_to_string(row_counts, ' → ') || '). One record went in; more than one came out.'
            ELSE 'One row in, one row out, all the way through ('
                 || array_to_string(row_counts, ' → ') || ').' END AS verdict
FROM summary
"""

FANOUT_REPORT_SQL = RECORD_TASKS_CTE + """
SELECT s.dag_id, s.run_id, s.record_key,
       list_transform(s.row_counts, lambda x: x::INT) AS row_counts, s.breaks,
       t.value AS total_discount_pct, l.value AS line_total
FROM summary s
LEFT JOIN firsts t
  ON t.dag_id = s.dag_id AND t.run_id = s.run_id AND t.record_key = s.record_key
 AND t.task_id = s.last_task AND t.field_name = 'total_discount_pct'
LEFT JOIN firsts l
  ON l.dag_id = s.dag_id AND l.run_id = s.run_id AND l.record_key = s.record_key
 AND l.task_id = s.last_task AND l.field_name = 'line_total'
WHERE len(s.breaks) > 0
"""

RUN_SHAPE_SUMMARY_SQL = WHOLE_RUN_ORDER_CTE + """
SELECT dag_id, run_id, task_id, min(task_pos)::INT AS task_pos, count(*) AS records,
       count(*) FILTER (WHERE fans_out) AS fanned,
       count(*) FILTER (WHERE rows_in IS NOT NULL AND rows_out = 0) AS dropped,
       list_sort(list_distinct(flatten(list(fields_added)))) AS fields_added,
       list_sort(list_distinct(flatten(list(fields_dropped)))) AS fields_dropped
FROM shape
GROUP BY dag_id, run_id, task_id
"""

TASK_ORDER_SQL = """
SELECT dag_id, run_id, task_id, min(captured_at) AS first_seen,
       row_number() OVER (PARTITION BY dag_id, run_id ORDER BY min(captured_at), task_id)::INT AS task_pos
FROM captures
GROUP BY dag_id, run_id, task_id
"""


def two_run_diff_sql(dag_id: str, left_run: str, right_run: str) -> tuple[str, str]:
    """Reference SQL for the row-count diff and the final-value diff of two runs."""
    base = RECORD_TASKS_CTE.replace(
        "SELECT * FROM captures WHERE record_key IS NOT NULL",
        f"SELECT * FROM captures WHERE record_key IS NOT NULL AND dag_id = '{dag_id}' "
        f"AND run_id IN ('{left_run}', '{right_run}')",
    )
    runs = f"""
, per AS (
  SELECT s.*, list_sort(list_distinct(list(t.task_id))) AS tasks
  FROM summary s JOIN shape t USING (dag_id, run_id, record_key)
  GROUP BY ALL
),
l AS (SELECT * FROM per WHERE run_id = '{left_run}'),
r AS (SELECT * FROM per WHERE run_id = '{right_run}')
SELECT coalesce(l.record_key, r.record_key) AS record_key,
       list_transform(coalesce(l.row_counts, []), lambda x: x::INT) AS left_row_counts,
       list_transform(coalesce(r.row_counts, []), lambda x: x::INT) AS right_row_counts,
       coalesce(l.row_counts, []) <> coalesce(r.row_counts, []) AS row_counts_differ,
       list_sort(list_distinct(list_concat(coalesce(l.tasks, []), coalesce(r.tasks, [])))) AS tasks
FROM l FULL OUTER JOIN r ON l.record_key = r.record_key
"""
    finals = f"""
, fin AS (
  SELECT f.run_id, f.record_key, f.field_name, f.value
  FROM summary s JOIN firsts f
    ON f.dag_id = s.dag_id AND f.run_id = s.run_id AND f.record_key = s.record_key
   AND f.task_id = s.last_task
),
l AS (SELECT * FROM fin WHERE run_id = '{left_run}'),
r AS (SELECT * FROM fin WHERE run_id = '{right_run}')
SELECT coalesce(l.record_key, r.record_key) AS record_key,
       coalesce(l.field_name, r.field_name) AS field_name,
       l.value AS left_value, r.value AS right_value,
       l.value IS DISTINCT FROM r.value AS differs
FROM l FULL OUTER JOIN r ON l.record_key = r.record_key AND l.field_name = r.field_name
"""
    return base + runs, base + finals
