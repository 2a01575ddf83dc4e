"""DuckDB reference queries giving exact values for the estimates in ``sketches`` (see ``operators.shared_sql``)."""

from crowdtab.operators.shared_sql import DEVICES, RECORDS

DISTINCT_COUNTS = f"""
WITH {RECORDS}
SELECT project_id, month, count(*) AS records, count(DISTINCT volunteer) AS volunteers,
       count(DISTINCT subject) AS subjects
FROM (SELECT *, date_trunc('month', created_at)::DATE AS month FROM records)
WHERE project_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ROLLUP (project_id, month)
"""

DURATIONS = f"""
WITH {DEVICES}
SELECT workflow_id, seconds FROM devices WHERE workflow_id IS NOT NULL AND seconds IS NOT NULL
"""
