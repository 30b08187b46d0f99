SELECT file_path, string_split(file_path, '/')[-1] AS file_name, strlen(content) AS size_bytes,
       greatest(len(lines) - (lines[-1] = '')::INT - 1, 0) AS rows_approx, modified_at
FROM (SELECT *, regexp_split_to_array(content, '\r\n|\r|\n') AS lines FROM export_files)
WHERE ends_with(file_path, '.csv')
