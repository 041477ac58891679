WITH versions AS (
  SELECT version_id, row_number() OVER (ORDER BY published_at DESC, version_id DESC) AS age
  FROM dashboard_version WHERE published_at IS NOT NULL
), valid AS (
  SELECT age, table_name, row_key, row_values FROM dashboard_row JOIN versions USING (version_id) WHERE age <= 2
  QUALIFY row_number() OVER (PARTITION BY age, table_name, row_key ORDER BY row_id DESC) = 1
), newer AS (SELECT * FROM valid WHERE age = 1), older AS (SELECT * FROM valid WHERE age = 2)
SELECT coalesce(n.table_name, o.table_name) AS table_name, coalesce(n.row_key, o.row_key) AS row_key,
       CASE WHEN o.age IS NULL THEN 'added' WHEN n.age IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.row_values AS old_values, n.row_values AS new_values
FROM newer n FULL JOIN older o ON n.table_name = o.table_name AND n.row_key IS NOT DISTINCT FROM o.row_key
WHERE n.row_values IS DISTINCT FROM o.row_values OR n.age IS NULL OR o.age IS NULL
