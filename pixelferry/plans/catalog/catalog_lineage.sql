WITH RECURSIVE entries AS ($current_entries),
links AS (
  SELECT DISTINCT t.id, s.id AS source
  FROM (SELECT id, unnest(tags) AS tag FROM entries) t
  JOIN entries s ON t.tag = 'source_datasets:' || s.id AND s.id <> t.id
),
paths AS (
  SELECT id, id AS root_id, 0 AS depth FROM entries WHERE id NOT IN (SELECT id FROM links)
  UNION
  SELECT l.id, p.root_id, p.depth + 1
  FROM paths p JOIN links l ON l.source = p.id
  WHERE p.depth < (SELECT count(DISTINCT id) FROM links)
)
SELECT e.id, (SELECT count(*) FROM links l WHERE l.id = e.id) AS n_sources, root_id, depth
FROM entries e LEFT JOIN paths p ON p.id = e.id
QUALIFY row_number() OVER (PARTITION BY e.id ORDER BY depth, root_id) = 1
