-- uses:
WITH f AS (
  SELECT entry_id, client_modified, string_split(path_display, '/') AS raw_parts FROM file_listing WHERE tag = 'file'),
p AS (SELECT *, CASE WHEN raw_parts[1] = '' THEN raw_parts[2:] ELSE raw_parts END AS parts FROM f),
q AS (SELECT *, parts[1:len(parts) - 1] AS folders, parts[len(parts)] AS file_name FROM p)
SELECT entry_id,
       coalesce(folders[1], '') AS level1, coalesce(folders[2], '') AS level2, coalesce(folders[3], '') AS level3,
       CASE WHEN len(folders) >= 4 THEN array_to_string(folders[4:], '/') ELSE '' END AS level4,
       file_name,
       CASE WHEN regexp_full_match(client_modified, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z')
            THEN try_strptime(replace(client_modified, 'Z', ''), ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f']) END AS modified,
       CASE WHEN regexp_matches(file_name, '(20\d{2})[-_](\d{1,2})[-_](\d{1,2})')
            THEN try_strptime(regexp_extract(file_name, '(20\d{2})[-_](\d{1,2})[-_](\d{1,2})', 1) || '-' ||
                              lpad(regexp_extract(file_name, '(20\d{2})[-_](\d{1,2})[-_](\d{1,2})', 2), 2, '0') || '-' ||
                              lpad(regexp_extract(file_name, '(20\d{2})[-_](\d{1,2})[-_](\d{1,2})', 3), 2, '0'), '%Y-%m-%d')::DATE END AS invoice_date,
       CASE WHEN contains(lower(file_name), 'qb') AND contains(lower(file_name), 'paid') THEN 'contains both QB and paid'
            WHEN contains(lower(file_name), 'qb') THEN 'contains QB'
            WHEN contains(lower(file_name), 'paid') THEN 'contains paid' ELSE 'unaccounted' END AS pay_status
FROM q
