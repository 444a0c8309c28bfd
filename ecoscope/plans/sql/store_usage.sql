-- Bytes and entry counts per store snapshot and top-level folder over distinct entries.
SELECT store, run_id, split_part(path, '/', 1) AS top,
       count(*) FILTER (WHERE kind = 'file') AS n_files,
       coalesce(sum(octet_length(content)) FILTER (WHERE kind = 'file'), 0) AS bytes,
       count(*) FILTER (WHERE kind = 'symlink') AS n_symlinks,
       count(*) FILTER (WHERE kind = 'special') AS n_special
FROM (SELECT DISTINCT store, run_id, path, kind, executable, content FROM store_manifest)
GROUP BY ALL
