"""DuckDB SQL equivalents of the exact methods in ``voting``, with loops unrolled (see ``operators.shared_sql``)."""

from crowdtab.operators.shared_sql import VOTES

_REWEIGHTING_STEP = """
weights_{next} AS MATERIALIZED (
    SELECT workflow_id, volunteer, avg(share) AS weight
    FROM votes JOIN shares_{this} USING (workflow_id, subject, task, value) GROUP BY ALL
),
shares_{next} AS MATERIALIZED (
    SELECT workflow_id, subject, task, value, count(*) AS votes,
           sum(weight) / sum(sum(weight)) OVER (PARTITION BY workflow_id, subject, task) AS share
    FROM votes JOIN weights_{next} USING (workflow_id, volunteer) GROUP BY workflow_id, subject, task, value
)"""

WEIGHTED_CONSENSUS = f"""
WITH {VOTES},
shares_0 AS (
    SELECT workflow_id, subject, task, value,
           count(*) / sum(count(*)) OVER (PARTITION BY workflow_id, subject, task) AS share
    FROM votes GROUP BY workflow_id, subject, task, value
),
{",".join(_REWEIGHTING_STEP.format(this=step, next=step + 1) for step in range(5))}
SELECT * FROM shares_5
"""

_EM_STEP = """
priors_{next} AS (
    SELECT workflow_id, task, truth, (1 + sum(p)) / (k + count(*)) AS prior
    FROM beliefs_{this} JOIN classes USING (workflow_id, task, truth) GROUP BY workflow_id, task, truth, k
),
rates_{next} AS (
    SELECT workflow_id, subject, task, truth,
           (1 + sum(p) OVER (PARTITION BY workflow_id, task, volunteer, truth, value))
           / (k + sum(p) OVER (PARTITION BY workflow_id, task, volunteer, truth)) AS rate
    FROM votes JOIN beliefs_{this} USING (workflow_id, subject, task) JOIN classes USING (workflow_id, task, truth)
),
scores_{next} AS (
    SELECT workflow_id, subject, task, truth, count(*) AS voters, ln(prior) + sum(ln(rate)) AS score
    FROM rates_{next} JOIN priors_{next} USING (workflow_id, task, truth)
    GROUP BY workflow_id, subject, task, truth, prior
),
beliefs_{next} AS MATERIALIZED (
    SELECT *, odds / sum(odds) OVER (PARTITION BY workflow_id, subject, task) AS p
    FROM (SELECT *, exp(score - max(score) OVER (PARTITION BY workflow_id, subject, task)) AS odds FROM scores_{next})
)"""

CONFUSION_WEIGHTED_CONSENSUS = f"""
WITH {VOTES},
classes AS (
    SELECT *, count(*) OVER (PARTITION BY workflow_id, task) AS k
    FROM (SELECT DISTINCT workflow_id, task, value AS truth FROM votes)
),
beliefs_0 AS (
    SELECT workflow_id, subject, task, truth, avg((value = truth)::INT) AS p
    FROM votes JOIN classes USING (workflow_id, task) GROUP BY ALL
),
{",".join(_EM_STEP.format(this=step, next=step + 1) for step in range(10))}
SELECT workflow_id, subject, task, voters, min(truth) AS value, probability
FROM (SELECT *, max(p) OVER (PARTITION BY workflow_id, subject, task) AS probability FROM beliefs_10)
WHERE p >= probability - 1e-9 GROUP BY ALL
"""
