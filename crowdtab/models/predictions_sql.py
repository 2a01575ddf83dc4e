"""DuckDB SQL for the examples and ground-truth labels of the ``predictions`` models (see ``operators.shared_sql``)."""

from crowdtab.operators.shared_sql import DEVICES, RECORDS

HELD_OUT_ATTEMPTS = f"""
WITH {RECORDS},
answers AS (
    SELECT id, r.workflow_id, subject, task, gold_standard, list_sort(list(DISTINCT value)) AS chosen
    FROM records r JOIN stored_annotations USING (id)
    WHERE value IS NOT NULL AND subject[-1] IN ('0', '5') GROUP BY ALL
),
gold AS (SELECT workflow_id, subject, task, arg_max(chosen, id) AS wanted FROM answers WHERE gold_standard GROUP BY ALL)
SELECT id, task, chosen = wanted AS correct
FROM answers JOIN gold USING (workflow_id, subject, task) WHERE gold_standard IS NOT TRUE
"""

RECORDS_WITH_TENURE = """
SELECT id, user_id, (epoch_us(created_at) - epoch_us(min(created_at) OVER own)) / 86400e6 AS days,
       (epoch_us(max(created_at) OVER ()) - epoch_us(min(created_at) OVER own)) / 86400e6 AS days_observed
FROM stored_classifications WHERE user_id IS NOT NULL AND created_at IS NOT NULL
WINDOW own AS (PARTITION BY user_id)
"""

HELD_OUT_USERS = f"""
SELECT user_id, count(*) FILTER (days < 1) AS first_day_records, bool_or(days >= 1 AND days < 31) AS returned
FROM ({RECORDS_WITH_TENURE}) WHERE user_id % 5 = 0 AND days_observed >= 31 GROUP BY user_id
"""

TIMED_RECORDS = f"""
WITH {DEVICES}
SELECT id, c.workflow_id, seconds FROM stored_classifications c JOIN devices USING (id)
WHERE seconds > 0 AND seconds <= 3600
"""
