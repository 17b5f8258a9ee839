-- Reference SQL (DuckDB) for the chain from one raw activity export to plan and
-- status intervals, written the plain way: whole-member windows and
-- correlated rule lookups. Placeholders: {p} prefix of the CTE names, {src}
-- the raw export, {as_of} the run time, {type_rules} and {status_rules} the
-- rule lists as VALUES rows (priority, pattern, label), {noise} the noise
-- subjects as a quoted list.
{p}_checked AS (
  SELECT source_seq,
         coalesce(nullif(lower(trim(target_email)), ''), nullif(lower(trim(source_email)), '')) AS email,
         nullif(trim(target_name), '') AS target_name,
         activity_type, subject, activity_status, activity_date, source_email, assignee_name,
         CASE WHEN regexp_full_match(activity_date, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}')
              THEN try_strptime(activity_date, '%Y-%m-%d %H:%M') END AS activity_ts
  FROM {src}
),
{p}_clean AS (
  SELECT source_seq, email, target_name, activity_type, subject, activity_ts, activity_status
  FROM {p}_checked WHERE email IS NOT NULL AND activity_ts IS NOT NULL
),
{p}_rejects AS (
  SELECT source_seq,
         CASE WHEN email IS NULL THEN 'no_member' ELSE 'bad_date' END AS reason,
         activity_date AS raw_date
  FROM {p}_checked WHERE email IS NULL OR activity_ts IS NULL
),
{p}_dedup AS (
  SELECT min(source_seq) AS source_seq, email, activity_type, subject, activity_ts, activity_status
  FROM {p}_clean GROUP BY email, activity_ts, activity_type, subject, activity_status
),
{p}_marked AS (
  SELECT *,
         CAST(row_number() OVER (PARTITION BY email, activity_ts, activity_type ORDER BY source_seq) AS INTEGER) AS position,
         CAST(count(*) OVER (PARTITION BY email, activity_ts, activity_type) AS INTEGER) AS group_size,
         nullif(regexp_extract(subject, 'from ([^ ]+)', 1), '') AS from_word,
         nullif(regexp_extract(subject, ' to ([^ ]+)', 1), '') AS to_word
  FROM {p}_dedup
),
{p}_pairs AS (
  SELECT email, activity_ts, activity_type,
         max(CASE WHEN position = 1 THEN subject END) AS s1, max(CASE WHEN position = 2 THEN subject END) AS s2,
         max(CASE WHEN position = 1 THEN from_word END) AS f1, max(CASE WHEN position = 2 THEN from_word END) AS f2,
         max(CASE WHEN position = 1 THEN to_word END) AS t1, max(CASE WHEN position = 2 THEN to_word END) AS t2
  FROM {p}_marked WHERE group_size > 1 GROUP BY email, activity_ts, activity_type
),
{p}_decided AS (
  SELECT email, activity_ts, activity_type,
         CASE
           WHEN activity_type = 'Membership Signup' AND contains(s1, 'Expired') <> contains(s2, 'Expired')
             THEN CASE WHEN contains(s1, 'Expired') THEN 2 ELSE 1 END
           WHEN activity_type = 'Membership Signup' AND contains(s1, 'Trial') <> contains(s2, 'Trial')
             THEN CASE WHEN contains(s1, 'Trial') THEN 2 ELSE 1 END
           WHEN activity_type <> 'Membership Signup' AND t1 = f2 AND f1 IS DISTINCT FROM t2 THEN 2
           WHEN activity_type <> 'Membership Signup' AND t2 = f1 AND f2 IS DISTINCT FROM t1 THEN 1
           WHEN activity_type <> 'Membership Signup' AND contains(s1, 'Expired') <> contains(s2, 'Expired')
             THEN CASE WHEN contains(s1, 'Expired') THEN 2 ELSE 1 END
           ELSE 2
         END AS keep
  FROM {p}_pairs
),
{p}_survivors AS (
  SELECT m.source_seq, m.email, m.activity_type, m.subject, m.activity_ts, m.activity_status
  FROM {p}_marked m LEFT JOIN {p}_decided d
    ON m.email = d.email AND m.activity_ts = d.activity_ts AND m.activity_type = d.activity_type
  WHERE m.group_size = 1 OR m.position = d.keep
),
{p}_seq AS (
  SELECT *, subject || '_' || CAST(row_number() OVER (PARTITION BY email ORDER BY activity_ts, source_seq) - 1 AS VARCHAR) AS type_raw
  FROM {p}_survivors WHERE subject NOT IN ({noise})
),
{p}_type_rules(priority, pattern, label) AS (VALUES {type_rules}),
{p}_status_rules(priority, pattern, label) AS (VALUES {status_rules}),
{p}_type_labelled AS (
  SELECT s.*, (SELECT r.label FROM {p}_type_rules r WHERE contains(s.subject, r.pattern) ORDER BY r.priority LIMIT 1) AS type_clean
  FROM {p}_seq s WHERE s.activity_type IN ('Membership Signup', 'Change Membership Type')
),
{p}_status_labelled AS (
  SELECT s.*, (SELECT r.label FROM {p}_status_rules r WHERE contains(s.subject, r.pattern) ORDER BY r.priority LIMIT 1) AS type_clean
  FROM {p}_seq s WHERE s.activity_type = 'Change Membership Status'
),
{p}_type_events AS (
  SELECT email, source_seq, activity_ts AS start_dt, type_raw, type_clean,
         type_clean || '_' || CAST(row_number() OVER (PARTITION BY email ORDER BY activity_ts, source_seq) - 1 AS VARCHAR) AS type
  FROM {p}_type_labelled WHERE type_clean IS NOT NULL
),
{p}_status_events AS (
  SELECT email, source_seq, activity_ts AS start_dt, type_raw, type_clean,
         type_clean || '_' || CAST(row_number() OVER (PARTITION BY email ORDER BY activity_ts, source_seq) - 1 AS VARCHAR) AS type
  FROM {p}_status_labelled WHERE type_clean IS NOT NULL
),
{p}_types_base AS (
  SELECT email, source_seq, type, type_raw, type_clean, start_dt,
         coalesce(lead(start_dt) OVER (PARTITION BY email ORDER BY start_dt, source_seq) - INTERVAL 24 HOUR,
                  TIMESTAMP '{as_of}') AS lead_date,
         TIMESTAMP '{as_of}' AS ingest_date
  FROM {p}_type_events
),
{p}_types AS (
  SELECT * FROM ({trial_columns_of_types_base})
),
{p}_statuses AS (
  SELECT email, source_seq, type, type_raw, type_clean, start_dt,
         coalesce(lead(start_dt) OVER (PARTITION BY email ORDER BY start_dt, source_seq) - INTERVAL 24 HOUR,
                  TIMESTAMP '{as_of}') AS lead_date,
         TIMESTAMP '{as_of}' AS ingest_date
  FROM {p}_status_events
)
