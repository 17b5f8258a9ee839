-- uses:
SELECT entry_id, name, path_lower, path_display,
       CASE WHEN regexp_full_match(client_modified, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z')
            THEN try_strptime(replace(client_modified, 'Z', ''), ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f']) END AS modified
FROM file_listing WHERE tag = 'file'
