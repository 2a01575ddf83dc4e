"""DuckDB reference queries for the reports in ``marks`` (see ``operators.shared_sql``)."""

from crowdtab.operators.shared_sql import DEVICES, RECORDS

MARK_GEOMETRY = """
WITH marks AS (
    SELECT *, len(marking) AS n, [p.x FOR p IN marking] AS xs, [p.y FOR p IN marking] AS ys
    FROM stored_annotations WHERE len(marking) > 0
),
areas AS (
    SELECT *, abs(list_sum([xs[i] * ys[i % n + 1] - xs[i % n + 1] * ys[i] FOR i IN range(1, n + 1)])) / 2 AS enclosed
    FROM marks
)
SELECT id, workflow_id, task, frame, tool, n AS points,
       list_min(xs) AS min_x, list_min(ys) AS min_y, list_max(xs) AS max_x, list_max(ys) AS max_y,
       coalesce(list_sum([sqrt((xs[i + 1] - xs[i]) ** 2 + (ys[i + 1] - ys[i]) ** 2) FOR i IN range(1, n)]), 0)
           AS length,
       if(n < 3 OR enclosed < 1e-6, 0, enclosed) AS area
FROM areas
"""

MARK_HEATMAP = f"""
WITH {DEVICES},
cells AS (
    SELECT id, a.workflow_id, task, tool,
           least(greatest(floor(10 * p.x / image['naturalWidth']), -1), 10)::INT AS cell_x,
           least(greatest(floor(10 * p.y / image['naturalHeight']), -1), 10)::INT AS cell_y
    FROM stored_annotations a JOIN devices USING (id), unnest(marking) drawn (p)
    WHERE image['naturalWidth'] > 0 AND image['naturalHeight'] > 0
)
SELECT workflow_id, task, tool, cell_x, cell_y, count(*) AS points, count(DISTINCT id) AS records,
       count(*) / sum(count(*)) OVER (PARTITION BY workflow_id, task, tool) AS share
FROM cells GROUP BY workflow_id, task, tool, cell_x, cell_y
"""

_MARKS = f"""{RECORDS},
marks AS MATERIALIZED (
    SELECT row_number() OVER () AS mark, id, volunteer, r.workflow_id, subject, task, frame, tool, details,
           dense_rank() OVER (ORDER BY r.workflow_id, subject, task, frame, tool) AS canvas,
           [p.x FOR p IN marking] AS xs, [p.y FOR p IN marking] AS ys
    FROM records r JOIN stored_annotations USING (id)
    WHERE r.workflow_id IS NOT NULL AND subject IS NOT NULL AND len(marking) > 0
)"""

MARK_OVERLAP = f"""
WITH {_MARKS},
boxes AS (
    SELECT *, list_min(xs) AS x0, list_max(xs) AS x1, list_min(ys) AS y0, list_max(ys) AS y1
    FROM marks WHERE x1 > x0 AND y1 > y0
),
pairs AS (
    SELECT a.mark, (a.x1 - a.x0) * (a.y1 - a.y0) + (b.x1 - b.x0) * (b.y1 - b.y0) AS areas,
           greatest(least(a.x1, b.x1) - greatest(a.x0, b.x0), 0)
           * greatest(least(a.y1, b.y1) - greatest(a.y0, b.y0), 0) AS common
    FROM boxes a JOIN boxes b ON a.canvas = b.canvas AND a.id <> b.id
),
best AS (SELECT mark, max(common / (areas - common)) AS overlap FROM pairs GROUP BY mark)
SELECT workflow_id, subject, task, frame, tool, count(*) AS marks, count(DISTINCT id) AS records,
       avg(coalesce(overlap, 0)) AS mean_overlap, max(coalesce(overlap, 0)) AS max_overlap
FROM boxes LEFT JOIN best USING (mark) GROUP BY ALL
"""

_OBJECTS = f"""RECURSIVE {_MARKS},
clicks AS (
    SELECT *, xs[1] AS x, ys[1] AS y, count(DISTINCT id) OVER (PARTITION BY canvas) AS drawers
    FROM marks WHERE len(xs) = 1
),
links AS (
    SELECT a.mark, b.mark AS other FROM clicks a JOIN clicks b USING (canvas)
    WHERE (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 400
),
reached AS (
    SELECT mark AS seed, mark FROM links GROUP BY mark HAVING min(other) = mark
    UNION
    SELECT seed, other FROM reached JOIN links USING (mark)
),
clustered AS (SELECT * FROM clicks JOIN (SELECT mark, min(seed) AS seed FROM reached GROUP BY mark) USING (mark)),
objects AS MATERIALIZED (
    SELECT canvas, seed, drawers, workflow_id, subject, task, frame, tool,
           row_number() OVER (PARTITION BY canvas ORDER BY min((c.x, c.y)))::INT AS cluster_no,
           count(*) AS marks, count(DISTINCT id) AS records, avg(c.x) AS x, avg(c.y) AS y,
           count(DISTINCT id) / drawers AS support
    FROM clustered c GROUP BY canvas, seed, drawers, workflow_id, subject, task, frame, tool
)"""

MARK_CLUSTERS = f"""
WITH {_OBJECTS}
SELECT * EXCLUDE (canvas, seed, drawers) FROM objects
"""

MARK_DETAIL_CONSENSUS = f"""
WITH {_OBJECTS},
counts AS (
    SELECT seed, detail_no, value, count(DISTINCT id) AS votes
    FROM (SELECT seed, id, generate_subscripts(details, 1) - 1 AS detail_no, unnest(details) AS value FROM clustered)
    GROUP BY ALL
)
SELECT workflow_id, subject, task, frame, tool, cluster_no, detail_no::INT AS detail_no, value, votes,
       votes / sum(votes) OVER (PARTITION BY seed, detail_no) AS share
FROM objects JOIN counts USING (seed)
QUALIFY row_number() OVER (PARTITION BY seed, detail_no ORDER BY votes DESC, value) = 1
"""

CLICK_ACCURACY = f"""
WITH {_OBJECTS},
chances AS (
    SELECT workflow_id, volunteer, support > 0.5 AS agreed,
           EXISTS (FROM clustered c WHERE c.id = visits.id AND c.seed = objects.seed) AS clicked
    FROM (SELECT DISTINCT canvas, id, volunteer FROM clustered) visits JOIN objects USING (canvas)
    WHERE drawers >= 3 AND volunteer IS NOT NULL
)
SELECT *, found / (found + stray) AS precision, found / nullif(found + missed, 0) AS recall
FROM (
    SELECT workflow_id, volunteer, count(*) FILTER (agreed AND clicked) AS found,
           count(*) FILTER (agreed AND NOT clicked) AS missed, count(*) FILTER (clicked AND NOT agreed) AS stray
    FROM chances GROUP BY ALL
)
"""
