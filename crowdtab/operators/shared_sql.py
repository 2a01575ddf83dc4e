"""Common table expressions for the ``*_sql`` modules.

Those modules are reference implementations of the queries in plain DuckDB SQL, run on the same tables with the session
time zone set to UTC. They are written for clarity rather than speed, and the tests compare the Spark results with them.
"""

RECORDS = """
records AS (
    SELECT *, coalesce('u:' || user_id, 'ip:' || user_ip) AS volunteer, nullif(subject_ids[1], '') AS subject
    FROM stored_classifications
)"""

BALLOTS = f"""{RECORDS},
ballots AS (
    SELECT workflow_id, subject, volunteer, min(id) AS id
    FROM records
    WHERE completed AND workflow_id IS NOT NULL AND subject IS NOT NULL AND volunteer IS NOT NULL
    GROUP BY ALL
)"""

VOTES = f"""{BALLOTS},
votes AS (
    SELECT b.workflow_id, subject, task, volunteer, id, min(value) AS value
    FROM ballots b JOIN stored_annotations USING (id)
    GROUP BY ALL
    HAVING count(DISTINCT value) = 1
)"""

DEVICES = r"""
clocks AS (
    SELECT *, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?(Z|[+-]\d\d:[0-5]\d)' AS clock_format,
           epoch_ms(try_cast(finished_at AS TIMESTAMPTZ)) - epoch_ms(try_cast(started_at AS TIMESTAMPTZ)) AS millis
    FROM stored_metadata
),
devices AS (
    SELECT *, list_filter(subject_dimensions, lambda frame: frame IS NOT NULL)[1] AS image,
           CASE WHEN regexp_full_match(started_at, clock_format) AND regexp_full_match(finished_at, clock_format)
                 AND millis >= 0 THEN millis / 1000 END AS seconds
    FROM clocks
)"""

LABELS = r"""
objects AS (
    SELECT id AS content_id, workflow_id, language,
           CASE WHEN json_valid(strings) THEN CASE WHEN json_type(strings) = 'OBJECT' THEN strings END END AS strings
    FROM workflow_contents
),
members AS (
    SELECT content_id, member.key AS text_key, arg_max(member.type, member.id) AS kind,
           arg_max(member.value ->> '$', member.id) AS wording
    FROM objects, json_each(strings) member
    GROUP BY ALL
),
texts AS (
    SELECT content_id, workflow_id, language FROM objects
    WHERE strings IS NOT NULL AND content_id NOT IN (SELECT content_id FROM members WHERE kind <> 'VARCHAR')
),
labels AS (
    SELECT content_id, text_key,
           replace(regexp_replace(wording, '(^|[\n\f])[\x00-\x09\x0b\x0d-\x20]*\|', '\1', 'g'), chr(10), ' ') AS label
    FROM texts JOIN members USING (content_id)
),
primary_texts AS (
    SELECT workflow_id, content_id FROM texts JOIN workflows ON id = workflow_id AND language = primary_language
),
first_labels AS (
    SELECT workflow_id, text_key, label
    FROM (SELECT workflow_id, min(content_id) AS content_id FROM primary_texts GROUP BY ALL)
    JOIN labels USING (content_id)
)"""
