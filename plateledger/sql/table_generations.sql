-- Replaced table versions without an open read, each with the time since which nobody needs it.
SELECT v.version_id, v.table_name, v.month, n.committed_at AS replaced_at,
       greatest(n.committed_at, coalesce((SELECT max(ended_at) FROM table_reads r WHERE r.version_id = v.version_id), n.committed_at)) AS free_since
FROM table_versions v, LATERAL (
    SELECT committed_at FROM table_versions l
    WHERE l.table_name = v.table_name AND l.month IS NOT DISTINCT FROM v.month
      AND (l.committed_at > v.committed_at OR l.committed_at = v.committed_at AND l.version_id > v.version_id)
    ORDER BY committed_at, version_id LIMIT 1) n
WHERE NOT EXISTS (SELECT 1 FROM table_reads r WHERE r.version_id = v.version_id AND r.ended_at IS NULL)
