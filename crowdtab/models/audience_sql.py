"""DuckDB SQL for the training data of the ``audience`` models (see ``operators.shared_sql``)."""

USER_PROFILES = """
SELECT user_id, count(*) AS records, count(DISTINCT created_at::DATE) AS active_days,
       count(DISTINCT project_id) AS projects, max(created_at::DATE) - min(created_at::DATE) + 1 AS span_days
FROM stored_classifications WHERE user_id IS NOT NULL AND project_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
"""

MEMBERSHIPS = """
SELECT user_id, project_id, user_id % 5 = 0 AND count(*) OVER own > 1 AND min(id) = max(min(id)) OVER own AS hidden
FROM stored_classifications WHERE user_id IS NOT NULL AND project_id IS NOT NULL
GROUP BY user_id, project_id WINDOW own AS (PARTITION BY user_id)
"""
