"""DuckDB SQL equivalents of the reports in ``consensus`` (see ``operators.shared_sql``)."""

from crowdtab.operators.shared_sql import BALLOTS, LABELS, RECORDS, VOTES

QUESTION_CONSENSUS = f"""
WITH {BALLOTS}, {LABELS},
chosen AS (
    SELECT DISTINCT b.workflow_id, subject, task, id, value,
           count(DISTINCT id) OVER (PARTITION BY b.workflow_id, subject, task) AS voters
    FROM ballots b JOIN stored_annotations USING (id) WHERE value IS NOT NULL
),
counts AS (SELECT workflow_id, subject, task, voters, value, count(*) AS votes FROM chosen GROUP BY ALL),
leaders AS (
    SELECT *, count(*) OVER (PARTITION BY workflow_id, subject, task, votes) > 1 AS tied,
           list(value) FILTER (2 * votes > voters) OVER (PARTITION BY workflow_id, subject, task) AS majority
    FROM counts
    QUALIFY row_number() OVER (PARTITION BY workflow_id, subject, task ORDER BY votes DESC, value) = 1
)
SELECT l.workflow_id, subject, task, voters, value, coalesce(label, '') AS value_label, votes, votes / voters AS share,
       tied, coalesce(list_sort(majority), []) AS majority_values
FROM leaders l
LEFT JOIN first_labels v ON v.workflow_id = l.workflow_id AND text_key = task || '.answers.' || value || '.label'
"""

SURVEY_CONSENSUS = f"""
WITH {BALLOTS},
picks AS (
    SELECT b.workflow_id, subject, task, id, choice, answers
    FROM ballots b JOIN stored_annotations USING (id) WHERE choice IS NOT NULL
),
items AS (
    SELECT workflow_id, subject, task, count(*) AS voters, list(named ORDER BY named)[(count(*) + 1) // 2] AS wanted
    FROM (SELECT workflow_id, subject, task, id, count(DISTINCT choice) AS named FROM picks GROUP BY ALL)
    GROUP BY ALL
),
follow_ups AS (
    SELECT workflow_id, subject, task, choice, entry.key AS question, answer, count(DISTINCT id) AS votes
    FROM picks, unnest(map_entries(answers)) entries (entry), unnest(entry.value) given (answer)
    GROUP BY ALL
),
usual AS (
    SELECT workflow_id, subject, task, choice, list_sort(list(question || '=' || answer)) AS top_answers
    FROM (
        FROM follow_ups QUALIFY row_number()
            OVER (PARTITION BY workflow_id, subject, task, choice, question ORDER BY votes DESC, answer) = 1
    )
    GROUP BY ALL
)
SELECT workflow_id, subject, task, choice,
       row_number() OVER (PARTITION BY workflow_id, subject, task ORDER BY votes DESC, choice)::INT AS rank,
       voters, votes, votes / voters AS share, coalesce(top_answers, []) AS top_answers
FROM (SELECT workflow_id, subject, task, choice, count(DISTINCT id) AS votes FROM picks GROUP BY ALL)
JOIN items USING (workflow_id, subject, task)
LEFT JOIN usual USING (workflow_id, subject, task, choice)
QUALIFY rank <= wanted
"""

SUBJECT_RETIREMENT = f"""
WITH {RECORDS},
sightings AS (
    SELECT workflow_id, shown AS subject, volunteer, created_at,
           count(DISTINCT volunteer) OVER (PARTITION BY workflow_id, shown ORDER BY created_at, id) >= 5 AS enough
    FROM records, unnest(list_distinct(subject_ids)) subjects (shown)
    WHERE completed AND workflow_id IS NOT NULL AND created_at IS NOT NULL AND volunteer IS NOT NULL AND shown <> ''
)
SELECT workflow_id, subject, count(*) AS records, count(DISTINCT volunteer) AS volunteers, min(created_at) AS first_at,
       min(created_at) FILTER (enough) AS retired_at, greatest(count(*) FILTER (enough) - 1, 0) AS surplus
FROM sightings GROUP BY ALL
"""

CONTESTED_SUBJECTS = f"""
WITH {VOTES},
races AS (
    SELECT workflow_id, subject, task, sum(n)::BIGINT AS voters,
           list(value ORDER BY n DESC, value) AS leaders, list(n ORDER BY n DESC) AS counts
    FROM (SELECT workflow_id, subject, task, value, count(*) AS n FROM votes GROUP BY ALL)
    GROUP BY ALL HAVING sum(n) >= 5 AND count(*) >= 2
),
margins AS (SELECT *, (counts[1] - counts[2]) / voters AS margin FROM races)
SELECT workflow_id,
       row_number() OVER (PARTITION BY workflow_id ORDER BY margin, voters DESC, subject, task)::INT AS rank,
       subject, task, voters, leaders[1] AS first_value, leaders[2] AS second_value, margin
FROM margins QUALIFY rank <= 20
"""

TASK_AGREEMENT = f"""
WITH {VOTES},
kept AS (SELECT *, count(*) OVER (PARTITION BY workflow_id, subject, task) AS m FROM votes QUALIFY m > 1),
pairs AS (
    SELECT workflow_id, task, count(DISTINCT a.subject) AS subjects, count(DISTINCT a.id) AS votes,
           sum(if(a.value <> b.value AND a.subject = b.subject, 1 / (a.m - 1), 0)) AS disagreement,
           count_if(a.value <> b.value) AS differing
    FROM kept a JOIN kept b USING (workflow_id, task)
    GROUP BY ALL
)
SELECT workflow_id, task, subjects, votes, disagreement / votes AS observed,
       differing / (votes * (votes - 1)) AS expected,
       CASE WHEN expected = 0 THEN NULL WHEN abs(1 - observed / expected) <= 1e-9 THEN 0
            ELSE 1 - observed / expected END AS alpha
FROM pairs
"""

CROWD_SIZE_CURVE = f"""
WITH {VOTES},
numbered AS (SELECT *, row_number() OVER (PARTITION BY workflow_id, subject, task ORDER BY id) AS place FROM votes),
counts AS (
    SELECT workflow_id, subject, task, crowd_size, value, count(*) AS total, count_if(place <= crowd_size) AS early
    FROM numbered, unnest([1, 3, 5, 7, 10, 15]) sizes (crowd_size)
    GROUP BY ALL
),
items AS (
    SELECT workflow_id, subject, task, crowd_size,
           first(value ORDER BY early DESC, value) = first(value ORDER BY total DESC, value) AS same
    FROM counts GROUP BY ALL HAVING sum(total) > crowd_size
)
SELECT workflow_id, task, crowd_size, count(*) AS subjects, count(*) FILTER (same) AS settled,
       avg(same::INT) AS share
FROM items GROUP BY ALL
"""

_JUDGED = """
gold AS (SELECT workflow_id, subject, task, arg_max(answer, id) AS truth FROM given WHERE gold_standard GROUP BY ALL),
judged AS (SELECT * FROM given JOIN gold USING (workflow_id, subject, task) WHERE gold_standard IS NOT TRUE)"""

_ATTEMPTS = f"""{RECORDS},
given AS (
    SELECT id, r.workflow_id, subject, volunteer, gold_standard, task, list(DISTINCT value ORDER BY value) AS answer
    FROM records r JOIN stored_annotations USING (id) WHERE value IS NOT NULL GROUP BY ALL
), {_JUDGED}"""

GOLD_ACCURACY = f"""
WITH {_ATTEMPTS}
SELECT workflow_id, volunteer, count(*) AS attempts, count(*) FILTER (answer = truth) AS correct,
       avg((answer = truth)::INT) AS accuracy, count(DISTINCT subject) AS subjects
FROM judged WHERE volunteer IS NOT NULL GROUP BY ALL
"""

LEARNING_CURVE = f"""
WITH {_ATTEMPTS},
careers AS (
    SELECT id, rank() OVER (PARTITION BY workflow_id, volunteer ORDER BY created_at) - 1 AS earlier
    FROM records WHERE volunteer IS NOT NULL AND created_at IS NOT NULL
)
SELECT workflow_id, if(earlier = 0, 0, 2 ** floor(log2(earlier + 0.5)))::BIGINT AS experience,
       count(DISTINCT volunteer) AS volunteers, count(*) AS attempts, count(*) FILTER (answer = truth) AS correct,
       avg((answer = truth)::INT) AS accuracy
FROM judged JOIN careers USING (id) GROUP BY ALL
"""

GOLD_CONFUSION = f"""
WITH {RECORDS},
given AS (
    SELECT id, r.workflow_id, subject, gold_standard, task, min(choice) AS answer
    FROM records r JOIN stored_annotations USING (id) GROUP BY ALL HAVING count(DISTINCT choice) = 1
), {_JUDGED}
SELECT workflow_id, task, truth AS gold_choice, answer AS choice, count(*) AS records,
       count(*) / sum(count(*)) OVER (PARTITION BY workflow_id, task, truth) AS share_of_gold,
       count(*) / sum(count(*)) OVER (PARTITION BY workflow_id, task, answer) AS share_of_choice
FROM judged GROUP BY workflow_id, task, truth, answer
"""
