-- Each uploaded file once.
SELECT DISTINCT *, split_part(file_path, '/', 2) AS feed FROM landing_files WHERE file_path LIKE 'raw/%/%'
