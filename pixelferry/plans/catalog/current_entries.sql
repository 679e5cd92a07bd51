SELECT DISTINCT * FROM hub_catalog QUALIFY listed_at = max(listed_at) OVER (PARTITION BY id)
