WITH RECURSIVE members AS (
  SELECT DISTINCT dataset_id, image_id, issue_subject_id AS grp
  FROM ($issues_of_stored_images) WHERE cause IS NULL AND issue_subject_id IS NOT NULL
),
shared AS (
  SELECT DISTINCT dataset_id, a.grp, b.grp AS other
  FROM members a JOIN members b USING (dataset_id, image_id)
),
linked AS (
  SELECT * FROM shared
  UNION
  SELECT l.dataset_id, l.grp, s.other
  FROM linked l JOIN shared s ON s.dataset_id = l.dataset_id AND s.grp = l.other
),
families AS (
  SELECT l.dataset_id, l.grp, min(image_id) AS family_id,
         count(DISTINCT image_id) AS n_images, count(DISTINCT other) AS n_groups
  FROM linked l JOIN members m ON m.dataset_id = l.dataset_id AND m.grp = l.other
  GROUP BY ALL
)
SELECT DISTINCT image_id, dataset_id, family_id, n_images, n_groups
FROM members JOIN families USING (dataset_id, grp)
