"""DuckDB SQL equivalents of the reports in ``answers`` (see ``operators.shared_sql``)."""

from crowdtab.operators.shared_sql import LABELS

ANSWER_DISTRIBUTION = f"""
WITH {LABELS},
answers AS (
    SELECT DISTINCT id, c.workflow_id, task, value
    FROM stored_classifications c JOIN stored_annotations USING (id)
    WHERE completed AND c.workflow_id IS NOT NULL AND value IS NOT NULL
),
totals AS (SELECT workflow_id, task, count(DISTINCT id) AS total FROM answers GROUP BY ALL)
SELECT a.workflow_id, task, value, coalesce(q.label, '') AS task_label, coalesce(v.label, '') AS value_label,
       count(*) AS records, count(*) / min(total) AS share
FROM answers a
JOIN totals USING (workflow_id, task)
LEFT JOIN first_labels q ON q.workflow_id = a.workflow_id AND q.text_key = task || '.question'
LEFT JOIN first_labels v ON v.workflow_id = a.workflow_id AND v.text_key = task || '.answers.' || value || '.label'
GROUP BY ALL
"""

VERSION_ANSWER_DRIFT = r"""
WITH answers AS (
    SELECT DISTINCT id, c.workflow_id, task, workflow_version, value
    FROM stored_classifications c JOIN stored_annotations USING (id)
    WHERE c.workflow_id IS NOT NULL AND value IS NOT NULL AND regexp_full_match(workflow_version, '\d{1,9}\.\d{1,9}')
),
steps AS (
    SELECT workflow_id, task, workflow_version, lag(workflow_version) OVER history AS previous_version,
           count(*) AS answers, lag(count(*)) OVER history AS previous_answers
    FROM answers GROUP BY workflow_id, task, workflow_version
    WINDOW history AS (PARTITION BY workflow_id, task ORDER BY split(workflow_version, '.')::INT[], workflow_version)
),
changes AS (
    SELECT s.*, value, abs(count_if(a.workflow_version = s.workflow_version) / min(s.answers)
                           - count_if(a.workflow_version = previous_version) / min(previous_answers)) AS change
    FROM steps s JOIN answers a USING (workflow_id, task)
    WHERE previous_version IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (value, change), sum(change) / 2 AS distance FROM changes GROUP BY ALL
"""

TASK_TRANSITIONS = """
WITH paths AS (
    SELECT workflow_id, completed,
           list_filter(answered_tasks, lambda task, place: place = 1 OR task <> answered_tasks[place - 1]) AS path
    FROM stored_classifications WHERE workflow_id IS NOT NULL
),
steps AS (
    SELECT *, unnest(list_prepend(NULL, path)) AS from_task, unnest(list_append(path, NULL)) AS to_task FROM paths
)
SELECT workflow_id, from_task, to_task, count(*) AS moves, count(*) FILTER (NOT completed) AS draft_moves,
       count(*) / sum(count(*)) OVER (PARTITION BY workflow_id, from_task) AS share
FROM steps GROUP BY workflow_id, from_task, to_task
"""

SURVEY_FILTER_USAGE = """
WITH picks AS (
    SELECT *, count(*) OVER (PARTITION BY workflow_id, task, choice)
              / count(*) OVER (PARTITION BY workflow_id, task) AS overall_share
    FROM stored_annotations WHERE choice IS NOT NULL AND workflow_id IS NOT NULL
),
used AS (SELECT *, unnest(map_keys(filters)) AS filter_name, unnest(map_values(filters)) AS filter_value FROM picks)
SELECT workflow_id, task, filter_name, filter_value, choice, count(*) AS picks,
       count(*) / sum(count(*)) OVER (PARTITION BY workflow_id, task, filter_name, filter_value) AS share,
       share / min(overall_share) AS lift
FROM used GROUP BY workflow_id, task, filter_name, filter_value, choice
"""

CHOICE_ASSOCIATION_RULES = """
WITH RECURSIVE items AS (
    SELECT DISTINCT workflow_id, id, choice FROM stored_annotations
    WHERE choice IS NOT NULL AND workflow_id IS NOT NULL
),
subsets AS (
    SELECT workflow_id, id, [choice] AS itemset FROM items
    UNION ALL
    SELECT workflow_id, id, list_append(itemset, choice)
    FROM subsets JOIN items USING (workflow_id, id) WHERE choice > itemset[-1]
),
counts AS (SELECT workflow_id, itemset, count(*) AS baskets FROM subsets GROUP BY ALL),
totals AS (SELECT workflow_id, count(DISTINCT id) AS total FROM items GROUP BY ALL),
rules AS (
    SELECT *, unnest(itemset) AS consequent FROM counts JOIN totals USING (workflow_id)
    WHERE len(itemset) > 1 AND baskets >= 2 AND baskets * 500 >= total
)
SELECT r.workflow_id, a.itemset AS antecedent, consequent, r.baskets, r.baskets / a.baskets AS confidence,
       confidence / (c.baskets / total) AS lift
FROM rules r
JOIN counts a ON a.workflow_id = r.workflow_id AND a.itemset = list_filter(r.itemset, lambda item: item <> consequent)
JOIN counts c ON c.workflow_id = r.workflow_id AND c.itemset = [consequent]
"""
