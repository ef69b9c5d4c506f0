SELECT archive_id, source_id, octet_length(content) AS n_bytes, sha256(content) AS sha256,
       content IS DISTINCT FROM
           lag(content) OVER (PARTITION BY source_id ORDER BY fetched_at, archive_id) AS changed
FROM timetable_archives
