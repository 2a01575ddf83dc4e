"""DuckDB SQL equivalents of the reports in ``behaviour`` (see ``operators.shared_sql``)."""

from crowdtab.operators.shared_sql import DEVICES, RECORDS

VOLUNTEER_SESSIONS = f"""
WITH {RECORDS}, {DEVICES},
pauses AS (
    SELECT volunteer, created_at, r.project_id, seconds,
           epoch_us(created_at) - epoch_us(lag(created_at) OVER (PARTITION BY volunteer ORDER BY created_at)) AS pause
    FROM records r LEFT JOIN devices USING (id) WHERE volunteer IS NOT NULL AND created_at IS NOT NULL
),
numbered AS (
    SELECT *, (1 + count(*) FILTER (pause > 1800e6) OVER (PARTITION BY volunteer ORDER BY created_at))::INT
              AS session_no
    FROM pauses
)
SELECT volunteer, session_no, min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS records,
       count(DISTINCT project_id) AS projects, sum(seconds) AS work_seconds, median(seconds) AS median_seconds
FROM numbered GROUP BY ALL
"""

RAPID_SUBMITTERS = f"""
WITH {RECORDS},
bursts AS (
    SELECT volunteer, created_at,
           count(*) OVER (PARTITION BY volunteer ORDER BY epoch_us(created_at) RANGE 59999999 PRECEDING) AS burst
    FROM records WHERE volunteer IS NOT NULL AND created_at IS NOT NULL
)
SELECT volunteer, count(*) AS records, count(*) FILTER (burst >= 15) AS rapid_records, max(burst) AS peak_burst,
       first(created_at ORDER BY burst DESC, created_at) AS peak_at
FROM bursts GROUP BY volunteer HAVING max(burst) >= 15
"""

ANONYMOUS_ATTRIBUTION = """
WITH sign_ins AS (
    SELECT user_ip, created_at, min(id) AS id, arg_min(user_id, id) AS user_id
    FROM stored_classifications WHERE user_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
),
nearest AS (
    SELECT a.id, a.user_ip, s.id AS matched_id, s.user_id,
           (epoch_us(s.created_at) - epoch_us(a.created_at)) / 1e6 AS wait
    FROM stored_classifications a ASOF LEFT JOIN sign_ins s ON a.user_ip = s.user_ip AND a.created_at <= s.created_at
    WHERE a.user_id IS NULL AND a.user_ip IS NOT NULL AND a.created_at IS NOT NULL
)
SELECT id, user_ip, if(wait <= 1800, matched_id, NULL) AS matched_id, if(wait <= 1800, user_id, NULL) AS user_id,
       if(wait <= 1800, wait, NULL) AS wait_seconds
FROM nearest
"""

LINKED_ACCOUNTS = """
WITH RECURSIVE visits AS (
    SELECT user_id, user_ip, count(*) AS n FROM stored_classifications WHERE user_id IS NOT NULL GROUP BY ALL
),
links AS (
    SELECT a.user_id, b.user_id AS other FROM visits a JOIN visits b USING (user_ip)
    UNION SELECT user_id, user_id FROM visits
),
reached AS (
    SELECT user_id AS seed, user_id FROM links GROUP BY user_id HAVING min(other) = user_id
    UNION
    SELECT seed, other FROM reached JOIN links USING (user_id)
),
members AS (
    SELECT * FROM visits JOIN (SELECT user_id, min(seed) AS component_id FROM reached GROUP BY ALL) USING (user_id)
),
components AS (
    SELECT component_id, count(DISTINCT user_id) AS accounts, count(DISTINCT user_ip) AS addresses
    FROM members GROUP BY ALL
)
SELECT user_id, component_id, accounts, addresses, sum(n)::BIGINT AS records
FROM members JOIN components USING (component_id) GROUP BY ALL
"""
