WITH earlier AS (
  SELECT DISTINCT id, sha FROM hub_catalog WHERE listed_at < TIMESTAMPTZ '2025-03-01 00:00:00+00'
  QUALIFY listed_at = max(listed_at) OVER (PARTITION BY id)
)
SELECT e.id, e.sha, downloads, likes, tags, listed_at,
       CASE WHEN o.id IS NULL THEN 'inserted'
            WHEN listed_at < TIMESTAMPTZ '2025-03-01 00:00:00+00' THEN 'untouched'
            WHEN o.sha IS DISTINCT FROM e.sha THEN 'revised'
            ELSE 'refreshed' END AS change_kind
FROM ($current_entries) e LEFT JOIN earlier o ON o.id = e.id
