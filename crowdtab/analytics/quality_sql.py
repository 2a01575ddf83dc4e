"""DuckDB reference queries for the data quality checks (see ``operators.shared_sql``)."""

from crowdtab.operators.shared_sql import LABELS

DOUBLE_SUBMISSIONS = """
WITH gaps AS (
    SELECT *, (epoch_us(created_at) - epoch_us(lag(created_at) OVER alike)) / 1e6 AS gap_seconds
    FROM classifications WHERE created_at IS NOT NULL
    WINDOW alike AS (PARTITION BY user_id, user_ip, workflow_id, subject_ids, annotations ORDER BY created_at, id)
)
SELECT id, workflow_id,
       last_value(CASE WHEN gap_seconds <= 5 THEN NULL ELSE id END IGNORE NULLS) OVER alike AS original_id, gap_seconds
FROM gaps
WINDOW alike AS (PARTITION BY user_id, user_ip, workflow_id, subject_ids, annotations ORDER BY created_at, id)
QUALIFY gap_seconds <= 5
"""

MESSAGE_OFFSET_GAPS = """
SELECT topic, msg_partition, lag(msg_offset) OVER log + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - lag(msg_offset) OVER log - 1 AS missing,
       lag(received_at) OVER log AS received_before, received_at AS received_after
FROM classification_messages
WINDOW log AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
QUALIFY missing > 0
"""

WAREHOUSE_AUDIT = """
WITH others AS (
    SELECT id, project_id, workflow_id FROM stored_metadata
    UNION SELECT id, project_id, workflow_id FROM stored_annotations
),
tasks AS (SELECT id, list(task ORDER BY task) AS stored FROM stored_annotations GROUP BY id),
problems AS (
    SELECT id, 'no_classification' AS problem FROM others ANTI JOIN stored_classifications USING (id)
    UNION SELECT id, 'no_metadata' FROM stored_classifications ANTI JOIN stored_metadata USING (id)
    UNION SELECT id, 'tasks_differ' FROM stored_classifications LEFT JOIN tasks USING (id)
    WHERE list_sort(answered_tasks) <> coalesce(stored, [])
    UNION SELECT id, 'keys_differ' FROM stored_classifications c JOIN others o USING (id)
    WHERE c.project_id IS DISTINCT FROM o.project_id OR c.workflow_id IS DISTINCT FROM o.workflow_id
)
SELECT id, problem, coalesce(len(stored), 0) AS annotation_rows FROM problems LEFT JOIN tasks USING (id)
"""

EXPORT_LOSSES = f"""
WITH {LABELS},
counted AS (
    SELECT *, (SELECT count(*) FROM stored_annotations a WHERE a.id = c.id) AS annotations,
           (SELECT count(*) FROM primary_texts t WHERE t.workflow_id = c.workflow_id) AS copies
    FROM stored_classifications c
),
outcomes AS (
    SELECT *, CASE WHEN project_id IS NULL THEN 'no_project'
                   WHEN annotations = 0 THEN 'no_annotations'
                   WHEN id NOT IN (SELECT id FROM stored_metadata) THEN 'no_metadata'
                   WHEN workflow_id IS NULL OR workflow_id NOT IN (SELECT id FROM workflows) THEN 'no_workflow'
                   WHEN copies = 0 THEN 'no_text'
                   WHEN copies > 1 THEN 'multiplied'
                   ELSE 'exported' END AS outcome
    FROM counted
)
SELECT project_id, workflow_id, outcome, count(*) AS records, sum(annotations)::BIGINT AS annotation_rows,
       sum(if(outcome IN ('multiplied', 'exported'), annotations * copies, 0))::BIGINT AS export_rows
FROM outcomes GROUP BY ALL
"""

MISSING_LABELS = f"""
WITH {LABELS},
needed AS (
    SELECT id, c.workflow_id, created_at, unnest([
               task || '.question', task || '.answers.' || value || '.label', task || '.tools.' || tool || '.label'
           ]) AS text_key
    FROM stored_classifications c JOIN stored_annotations USING (id)
)
SELECT workflow_id, text_key, count(*) AS annotations, count(DISTINCT id) AS records,
       min(created_at) AS first_seen, max(created_at) AS last_seen
FROM needed ANTI JOIN (SELECT * FROM primary_texts JOIN labels USING (content_id)) USING (workflow_id, text_key)
WHERE workflow_id IS NOT NULL AND text_key IS NOT NULL
GROUP BY ALL
"""
