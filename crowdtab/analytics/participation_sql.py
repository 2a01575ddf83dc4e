"""DuckDB reference queries for the reports in ``participation`` (see ``operators.shared_sql``)."""

from crowdtab.operators.shared_sql import DEVICES, RECORDS

ACTIVITY_ROLLUP = f"""
WITH {RECORDS}
SELECT CASE grouping(project_id, workflow_id) WHEN 0 THEN 'workflow' WHEN 1 THEN 'project' ELSE 'all' END AS level,
       project_id, workflow_id, count(*) AS records, count(*) FILTER (completed) AS completed_records,
       count(*) FILTER (gold_standard) AS gold_records, count(*) FILTER (user_id IS NULL) AS anonymous_records,
       count(DISTINCT volunteer) AS volunteers, count(DISTINCT subject) AS subjects,
       count(DISTINCT user_group_id) AS user_groups, coalesce(sum(len(answered_tasks)), 0)::BIGINT AS annotations
FROM records GROUP BY ROLLUP (project_id, workflow_id)
"""

DAILY_ACTIVITY = f"""
WITH {RECORDS},
dated AS (
    SELECT project_id, volunteer, created_at::DATE AS active_on,
           min(created_at::DATE) OVER (PARTITION BY project_id, volunteer) AS joined_on
    FROM records WHERE project_id IS NOT NULL AND created_at IS NOT NULL
),
calendar AS (
    SELECT project_id, unnest(generate_series(min(active_on), max(active_on), INTERVAL 1 DAY))::DATE AS day
    FROM dated GROUP BY project_id
)
SELECT project_id, day, count(*) FILTER (active_on = day) AS records, count(*) AS total_records,
       count(DISTINCT volunteer) FILTER (active_on = day) AS volunteers,
       count(DISTINCT volunteer) FILTER (joined_on = day) AS new_volunteers,
       count(DISTINCT volunteer) FILTER (active_on >= day - 6) AS weekly_volunteers
FROM calendar JOIN dated USING (project_id) WHERE active_on <= day GROUP BY ALL
"""

PROJECT_LEADERBOARD = """
WITH entries AS (
    SELECT project_id, date_trunc('month', created_at)::DATE AS month, created_at::DATE AS day,
           unnest(['user', 'group']) AS board, unnest([user_id, user_group_id]) AS member_id
    FROM stored_classifications WHERE completed AND project_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT project_id, month, board, member_id,
       rank() OVER (PARTITION BY project_id, month, board ORDER BY count(*) DESC)::INT AS rank,
       count(*) AS records, count(DISTINCT day) AS active_days,
       count(*) / sum(count(*)) OVER (PARTITION BY project_id, month, board) AS share
FROM entries WHERE member_id IS NOT NULL
GROUP BY project_id, month, board, member_id
QUALIFY rank <= 10
"""

EFFORT_CONCENTRATION = f"""
WITH {RECORDS},
efforts AS (
    SELECT project_id, volunteer, count(*) AS n FROM records
    WHERE project_id IS NOT NULL AND volunteer IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER busiest AS place, sum(n) OVER busiest AS so_far,
           count(*) OVER (PARTITION BY project_id) AS members, sum(n) OVER (PARTITION BY project_id) AS total
    FROM efforts WINDOW busiest AS (PARTITION BY project_id ORDER BY n DESC, volunteer)
),
pairs AS (SELECT project_id, sum(abs(a.n - b.n)) AS apart FROM efforts a JOIN efforts b USING (project_id) GROUP BY ALL)
SELECT project_id, count(*) AS volunteers, sum(n)::BIGINT AS records,
       count(*) FILTER (n = 1) AS single_record_volunteers,
       min(place) FILTER (2 * so_far >= total) AS volunteers_for_half,
       sum(n) FILTER (place <= ceil(members / 10)) / sum(n) AS top_tenth_share,
       min(apart) / (2 * count(*) * sum(n)) AS gini
FROM ranked JOIN pairs USING (project_id) GROUP BY ALL
"""

COHORT_RETENTION = """
WITH weeks AS (
    SELECT project_id, user_id, date_trunc('week', created_at)::DATE AS week,
           min(week) OVER (PARTITION BY project_id, user_id) AS cohort_week
    FROM stored_classifications WHERE project_id IS NOT NULL AND user_id IS NOT NULL AND created_at IS NOT NULL
),
sizes AS (SELECT project_id, cohort_week, count(DISTINCT user_id) AS size FROM weeks GROUP BY ALL)
SELECT project_id, cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, count(DISTINCT user_id) AS users,
       min(size) AS cohort_size, count(DISTINCT user_id) / min(size) AS retention
FROM weeks JOIN sizes USING (project_id, cohort_week) GROUP BY ALL
"""

LOCAL_HOUR_PROFILE = f"""
WITH {RECORDS},
shifted AS (
    SELECT r.project_id, volunteer, try_cast(utc_offset AS INT) AS shift,
           CASE WHEN regexp_full_match(utc_offset, '-?[0-9]{{1,5}}') AND shift BETWEEN -43200 AND 50400
                THEN created_at::TIMESTAMP + to_seconds(shift) END AS local_time
    FROM records r LEFT JOIN stored_metadata USING (id) WHERE r.project_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT project_id, isodow(local_time)::INT AS weekday, hour(local_time)::INT AS hour, count(*) AS records,
       count(DISTINCT volunteer) AS volunteers, count(*) / sum(count(*)) OVER (PARTITION BY project_id) AS share
FROM shifted GROUP BY project_id, weekday, hour
"""

DISPLAY_PROFILE = f"""
WITH {DEVICES}
SELECT project_id, coalesce(nullif(regexp_extract(user_agent, '^([A-Za-z]+)/', 1), ''), 'unknown') AS browser,
       CASE WHEN coalesce(viewport['width'], 0) <= 0 THEN 'unknown' WHEN viewport['width'] < 768 THEN 'small'
            WHEN viewport['width'] < 1280 THEN 'medium' ELSE 'large' END AS screen,
       count(*) AS records,
       avg(CASE WHEN image['clientWidth'] > 0 AND image['naturalWidth'] > 0
                THEN image['clientWidth'] / image['naturalWidth'] END) AS mean_scale,
       median(seconds) AS median_seconds
FROM devices GROUP BY ALL
"""

REVIEW_SAMPLE = """
SELECT workflow_id, row_number() OVER (PARTITION BY workflow_id ORDER BY sha256(id::VARCHAR))::INT AS sample_no,
       id, user_id, subject_ids, greatest(count(*) OVER (PARTITION BY workflow_id) / 50, 1) AS weight
FROM stored_classifications WHERE completed AND workflow_id IS NOT NULL
QUALIFY sample_no <= 50
"""
