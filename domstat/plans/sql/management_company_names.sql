WITH stated AS (
  SELECT communal_service_id, nullif(regexp_extract(description, '(?s)под управлением (.*?»)', 1), '') AS name
  FROM houses WHERE communal_service_id IS NOT NULL
), counted AS (
  SELECT communal_service_id, name, count(*) AS n FROM stated GROUP BY ALL
), best AS (
  SELECT * FROM counted WHERE name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY communal_service_id ORDER BY n DESC, name) = 1
)
SELECT c.communal_service_id, any_value(b.name) AS company_name, coalesce(any_value(b.n), 0)::BIGINT AS stating_rows,
  count(c.name)::BIGINT AS names, sum(c.n)::BIGINT AS rows
FROM counted c LEFT JOIN best b USING (communal_service_id) GROUP BY c.communal_service_id
