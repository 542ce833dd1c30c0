WITH
-- @snapshots
, kinds AS (SELECT * FROM (VALUES ('added'), ('removed'), ('modified')) v(kind)),
totals AS (SELECT kind, count(*) AS total FROM enriched GROUP BY kind),
digest_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY kind ORDER BY file_path, row_no, lookup_row NULLS FIRST) AS position FROM enriched
)
SELECT k.kind, coalesce(r.position, 0) AS position, coalesce(t.total, 0) AS total,
  greatest(coalesce(t.total, 0) - 10, 0) AS more, r.programme_code, r.programme_name, r.institution_name,
  r.degree_level, r.municipality, r.division, r.description
FROM kinds k LEFT JOIN totals t USING (kind) LEFT JOIN (SELECT * FROM digest_ranked WHERE position <= 10) r USING (kind)
