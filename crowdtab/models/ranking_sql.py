"""DuckDB SQL equivalent of ``ranking``, with iterations unrolled (see ``operators.shared_sql``)."""

_UPDATE = """
strengths_{next} AS MATERIALIZED (
    SELECT g.workflow_id, g.task, g.subject, count(*) AS games, count(*) FILTER (won) AS wins,
           (count(*) FILTER (won) + 1) / (2 / (own.strength + 1) + sum(1 / (own.strength + other.strength))) AS strength
    FROM sides g
    JOIN strengths_{this} own USING (workflow_id, task, subject)
    JOIN strengths_{this} other ON other.workflow_id = g.workflow_id AND other.task = g.task
                               AND other.subject = g.opponent
    GROUP BY g.workflow_id, g.task, g.subject, own.strength
)"""

PAIRWISE_SUBJECT_RANKING = f"""
WITH contests AS (
    SELECT c.id, c.workflow_id, task, subject_ids, min(value) AS winner
    FROM stored_classifications c
    JOIN stored_annotations USING (id)
    JOIN workflows w ON w.id = c.workflow_id
    WHERE completed AND pairwise AND len(subject_ids) = 2 AND subject_ids[1] <> subject_ids[2]
    GROUP BY ALL
    HAVING count(DISTINCT value) = 1 AND winner IN (0, 1)
),
sides AS MATERIALIZED (
    SELECT workflow_id, task, subject_ids[1] AS subject, subject_ids[2] AS opponent, winner = 0 AS won FROM contests
    UNION ALL SELECT workflow_id, task, subject_ids[2], subject_ids[1], winner = 1 FROM contests
),
strengths_0 AS (SELECT DISTINCT workflow_id, task, subject, 1::DOUBLE AS strength FROM sides),
{",".join(_UPDATE.format(this=step, next=step + 1) for step in range(20))}
SELECT * FROM strengths_20
"""
