WITH
-- @snapshots
SELECT position, programme_code, programme_name, institution_name, degree_level, municipality,
  greatest((SELECT count(*) FROM cur) - 10, 0) AS remaining
FROM (SELECT *, row_number() OVER (ORDER BY file_path, row_no) AS position FROM cur) WHERE position <= 10
