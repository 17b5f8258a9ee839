-- Reference SQL (DuckDB) for merging a newer extract's intervals into history.
-- Placeholders: {m} prefix, {h} history rows, {b} batch rows.
{m}_rows AS (
  SELECT email, source_seq, type, type_raw, type_clean, start_dt, ingest_date FROM {h}
  WHERE start_dt < coalesce((SELECT min(start_dt) FROM {b}), TIMESTAMP '9999-12-31 00:00:00')
  UNION ALL
  SELECT email, source_seq, type, type_raw, type_clean, start_dt, ingest_date FROM {b}
),
{m}_newest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY email, type, type_raw, start_dt, type_clean
                                 ORDER BY ingest_date DESC, source_seq DESC) AS rn
    FROM {m}_rows) WHERE rn = 1
),
{m}_base AS (
  SELECT email, source_seq, type, type_raw, type_clean, start_dt,
         coalesce(lead(start_dt) OVER (PARTITION BY email ORDER BY start_dt, source_seq) - INTERVAL 24 HOUR,
                  (SELECT max(ingest_date) FROM {m}_newest)) AS lead_date,
         ingest_date
  FROM {m}_newest
)
