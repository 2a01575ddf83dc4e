"""DuckDB SQL equivalents of the export queries over stored tables (see ``operators.shared_sql``)."""

from crowdtab.operators.shared_sql import DEVICES, LABELS, RECORDS

WORKFLOW_TEXTS = f"""
WITH {LABELS}
SELECT workflow_id, content_id, text_key, label FROM primary_texts JOIN labels USING (content_id)
"""

EXPORT_ROWS = f"""
WITH {LABELS}, {DEVICES}
SELECT c.id, user_id, updated_at, created_at, user_group_id, completed, gold_standard, expert_classifier,
       workflow_version, array_to_string(subject_ids, ',') AS subject_ids, user_ip,
       array_to_string(answered_tasks, ',') AS answered_tasks, c.project_id, c.workflow_id, task, value, choice,
       to_json(answers)::VARCHAR AS answers, to_json(filters)::VARCHAR AS filters,
       array_to_string(list_transform(marking, lambda p: '[' || p.x || ',' || p.y || ']'), ',') AS marking,
       frame, tool, array_to_string(details, ',') AS details,
       started_at, finished_at, user_agent, utc_offset, user_language,
       coalesce(q.label, '') AS task_label, coalesce(t.label, '') AS tool_label, coalesce(v.label, '') AS value_label,
       viewport['height'] AS viewport_height, viewport['width'] AS viewport_width,
       image['clientHeight'] AS client_height, image['clientWidth'] AS client_width,
       image['naturalHeight'] AS natural_height, image['naturalWidth'] AS natural_width
FROM stored_classifications c
JOIN stored_annotations USING (id)
JOIN devices USING (id)
JOIN primary_texts w ON w.workflow_id = c.workflow_id
LEFT JOIN labels q ON q.content_id = w.content_id AND q.text_key = task || '.question'
LEFT JOIN labels t ON t.content_id = w.content_id AND t.text_key = task || '.tools.' || tool || '.label'
LEFT JOIN labels v ON v.content_id = w.content_id AND v.text_key = task || '.answers.' || value || '.label'
WHERE c.project_id IS NOT NULL
"""

CSV_FROM_WAREHOUSE = f"SELECT * FROM ({EXPORT_ROWS}) WHERE project_id = 3"

EXPORT_PER_RECORD = f"""
WITH {LABELS},
responses AS (
    SELECT id, task, task || '=' || coalesce(
               CASE WHEN value IS NOT NULL THEN v.label WHEN choice IS NOT NULL THEN choice ELSE t.label END, ''
           ) AS response
    FROM stored_classifications c
    JOIN stored_annotations USING (id)
    LEFT JOIN first_labels t ON t.workflow_id = c.workflow_id AND t.text_key = task || '.tools.' || tool || '.label'
    LEFT JOIN first_labels v ON v.workflow_id = c.workflow_id AND v.text_key = task || '.answers.' || value || '.label'
)
SELECT id, c.project_id, c.workflow_id, user_id, created_at, user_language,
       coalesce(tasks, 0) AS tasks, coalesce(responses, []) AS responses
FROM stored_classifications c
LEFT JOIN stored_metadata USING (id)
LEFT JOIN (
    SELECT id, count(DISTINCT task) AS tasks, list(response ORDER BY response) AS responses FROM responses GROUP BY id
) USING (id)
"""

_CASES = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

EXPORT_IN_USER_LANGUAGE = f"""
WITH {LABELS},
translations AS (
    SELECT workflow_id, text_key, map(list(spoken), list(label)) AS by_language
    FROM (
        SELECT workflow_id, translate(language, {_CASES}) AS spoken, min(content_id) AS content_id
        FROM texts WHERE language IS NOT NULL GROUP BY ALL
    )
    JOIN labels USING (content_id)
    GROUP BY ALL
),
answers AS (
    SELECT c.id, c.workflow_id, task, value, by_language, translate(user_language, {_CASES}) AS spoken,
           list_filter(
               [spoken, split_part(spoken, '-', 1), translate(primary_language, {_CASES})],
               lambda tried: by_language[tried] IS NOT NULL
           )[1] AS label_language
    FROM stored_classifications c
    JOIN stored_annotations USING (id)
    LEFT JOIN stored_metadata USING (id)
    LEFT JOIN workflows w ON w.id = c.workflow_id
    LEFT JOIN translations t ON t.workflow_id = c.workflow_id AND text_key = task || '.answers.' || value || '.label'
    WHERE value IS NOT NULL
)
SELECT id, workflow_id, task, value, coalesce(by_language[label_language], '') AS value_label, label_language
FROM answers
"""

EXPORT_WITHOUT_IDENTITIES = f"""
WITH {RECORDS},
aliases AS (
    SELECT project_id, volunteer, row_number() OVER (PARTITION BY project_id ORDER BY min(id)) AS alias
    FROM records WHERE volunteer IS NOT NULL GROUP BY project_id, volunteer
)
SELECT id, project_id, workflow_id, alias, user_id IS NOT NULL AS signed_in, created_at::DATE AS created_on,
       subject_ids, answered_tasks
FROM records LEFT JOIN aliases USING (project_id, volunteer)
WHERE project_id IS NOT NULL
"""

EXPORTED_ANNOTATIONS = f"""
WITH {LABELS}
SELECT id, c.project_id, c.workflow_id, created_at, task, value, choice, answers, filters, marking, frame, tool, details
FROM stored_classifications c
JOIN stored_metadata USING (id)
JOIN stored_annotations USING (id)
JOIN primary_texts t ON t.workflow_id = c.workflow_id
WHERE c.project_id IS NOT NULL
"""
