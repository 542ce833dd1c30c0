-- Shared definitions: catalogue, cleaned rows, the latest snapshot pair.
-- White space is the Unicode White_Space set.
files AS (
  SELECT file_path, min(landed_at) AS landed_at FROM snapshot_files GROUP BY file_path
),
named AS (
  SELECT file_path, landed_at,
         regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS folder,
         regexp_extract(file_path, '[^/]*$', 0) AS base
  FROM files
),
dated AS (
  SELECT file_path, landed_at, folder,
         TRY_CAST(printf('20%s-%s-%s',
             regexp_extract(base, '^registro ([0-9]{2})-([0-9]{2})-([0-9]{2})(__([0-9]{6}))?\.xlsx$', 3),
             regexp_extract(base, '^registro ([0-9]{2})-([0-9]{2})-([0-9]{2})(__([0-9]{6}))?\.xlsx$', 2),
             regexp_extract(base, '^registro ([0-9]{2})-([0-9]{2})-([0-9]{2})(__([0-9]{6}))?\.xlsx$', 1)) AS DATE) AS snapshot_date,
         coalesce(TRY_CAST(NULLIF(regexp_extract(base, '^registro ([0-9]{2})-([0-9]{2})-([0-9]{2})(__([0-9]{6}))?\.xlsx$', 5), '') AS INTEGER), 0) AS version
  FROM named
  WHERE regexp_matches(base, '^registro ([0-9]{2})-([0-9]{2})-([0-9]{2})(__([0-9]{6}))?\.xlsx$')
),
catalog AS (
  SELECT file_path, folder, snapshot_date, version, landed_at,
         version = max(version) OVER (PARTITION BY folder, snapshot_date) AS chosen
  FROM dated WHERE snapshot_date IS NOT NULL
),
ranked AS (
  SELECT r.*, row_number() OVER (PARTITION BY file_path ORDER BY row_no DESC) AS from_end FROM snapshot_rows r
),
trimmed AS (
  SELECT r.*,
    regexp_replace(programme_code, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t_code,
    regexp_replace(replace(credits, ',', ''), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t_credits,
    regexp_replace(replace(tuition, ',', ''), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t_tuition,
    regexp_replace(institution_code, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t_inst,
    regexp_replace(duration_periods, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t_duration,
    regexp_replace(registration_date, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t_reg
  FROM ranked r WHERE from_end > 2
),
norm AS (
  SELECT file_path, row_no,
    CASE WHEN regexp_matches(t_inst, '^[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(t_inst, '^([0-9]+)', 1) AS BIGINT) END AS institution_code,
    institution_name, sector, department, municipality,
    TRY_CAST(regexp_extract(t_code, '^([0-9]+)', 1) AS BIGINT) AS programme_code,
    programme_name, modality,
    coalesce(CASE WHEN regexp_matches(t_credits, '^[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(t_credits, '^([0-9]+)', 1) AS INTEGER) END, 0) AS credits,
    CASE WHEN regexp_matches(t_duration, '^[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(t_duration, '^([0-9]+)', 1) AS INTEGER) END AS duration_periods,
    period_unit,
    CASE WHEN regexp_matches(t_tuition, '^[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(t_tuition AS DECIMAL(18,2)) END AS tuition,
    admission_frequency,
    CASE
      WHEN regexp_matches(t_reg, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(t_reg AS DATE)
      WHEN regexp_matches(t_reg, '^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$') THEN TRY_CAST(substr(t_reg, 1, 10) AS DATE)
      WHEN regexp_matches(t_reg, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN TRY_CAST(printf('%04d-%02d-%02d',
           CAST(regexp_extract(t_reg, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER),
           CAST(regexp_extract(t_reg, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER),
           CAST(regexp_extract(t_reg, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER)) AS DATE)
    END AS registration_date,
    field_broad, field_narrow, field_detailed, knowledge_area, degree_level
  FROM trimmed
  WHERE regexp_matches(t_code, '^[0-9]+(\.[0-9]+)?$') AND TRY_CAST(regexp_extract(t_code, '^([0-9]+)', 1) AS BIGINT) IS NOT NULL
),
snaps AS (
  SELECT c.snapshot_date, n.* FROM norm n JOIN catalog c USING (file_path) WHERE c.chosen
),
cur_date AS (SELECT max(snapshot_date) AS d FROM catalog),
prev_date AS (SELECT max(snapshot_date) AS d FROM catalog WHERE snapshot_date < (SELECT d FROM cur_date)),
cur AS (SELECT * EXCLUDE (snapshot_date) FROM snaps WHERE snapshot_date = (SELECT d FROM cur_date)),
prev AS (SELECT * EXCLUDE (snapshot_date) FROM snaps WHERE snapshot_date = (SELECT d FROM prev_date)),
first_cur AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY programme_code ORDER BY file_path, row_no) AS rn FROM cur) WHERE rn = 1
),
pairs AS (
  SELECT run_date, previous_date FROM (
    SELECT snapshot_date AS run_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT snapshot_date FROM catalog)
  ) WHERE previous_date IS NOT NULL
),
firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_date, programme_code ORDER BY file_path, row_no) AS rn FROM snaps
  ) WHERE rn = 1
),
modified_all AS (
  SELECT pr.run_date, c.* EXCLUDE (snapshot_date),
    p.modality AS modality_prev, p.credits AS credits_prev, p.tuition AS tuition_prev,
    p.municipality AS municipality_prev, p.degree_level AS degree_level_prev
  FROM pairs pr
  JOIN firsts c ON c.snapshot_date = pr.run_date
  JOIN firsts p ON p.snapshot_date = pr.previous_date AND p.programme_code = c.programme_code
  WHERE coalesce(c.modality, '') <> coalesce(p.modality, '')
     OR c.credits IS DISTINCT FROM p.credits
     OR c.tuition IS DISTINCT FROM p.tuition
     OR coalesce(c.municipality, '') <> coalesce(p.municipality, '')
     OR coalesce(c.degree_level, '') <> coalesce(p.degree_level, '')
),
texts AS (
  SELECT m.*,
    coalesce(m.modality, 'nan') AS n1, coalesce(m.modality_prev, 'nan') AS o1,
    CAST(m.credits AS VARCHAR) AS n2, CAST(m.credits_prev AS VARCHAR) AS o2,
    coalesce(regexp_replace(regexp_replace(CAST(m.tuition AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', ''), 'nan') AS n3,
    coalesce(regexp_replace(regexp_replace(CAST(m.tuition_prev AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', ''), 'nan') AS o3,
    coalesce(m.municipality, 'nan') AS n4, coalesce(m.municipality_prev, 'nan') AS o4,
    coalesce(m.degree_level, 'nan') AS n5, coalesce(m.degree_level_prev, 'nan') AS o5
  FROM modified_all m
),
stripped AS (
  SELECT * EXCLUDE (n1, o1, n2, o2, n3, o3, n4, o4, n5, o5),
    regexp_replace(n1, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS n1, regexp_replace(o1, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS o1, regexp_replace(n2, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS n2, regexp_replace(o2, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS o2, regexp_replace(n3, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS n3, regexp_replace(o3, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS o3,
    regexp_replace(n4, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS n4, regexp_replace(o4, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS o4, regexp_replace(n5, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS n5, regexp_replace(o5, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS o5
  FROM texts
),
described AS (
  SELECT * EXCLUDE (n1, o1, n2, o2, n3, o3, n4, o4, n5, o5),
    coalesce(NULLIF(concat_ws(' | ',
      CASE WHEN n1 <> o1 THEN 'modality: ' || o1 || ' → ' || n1 END,
      CASE WHEN n2 <> o2 THEN 'credits: ' || o2 || ' → ' || n2 END,
      CASE WHEN n3 <> o3 THEN 'tuition: ' || o3 || ' → ' || n3 END,
      CASE WHEN n4 <> o4 THEN 'municipality: ' || o4 || ' → ' || n4 END,
      CASE WHEN n5 <> o5 THEN 'degree_level: ' || o5 || ' → ' || n5 END), ''), 'Cambio en otros campos') AS description
  FROM stripped
),
lookup_pairs AS (
  SELECT detailed_field, division, min(row_no) AS lookup_row FROM field_divisions GROUP BY detailed_field, division
),
changes_all AS (
  SELECT 'added' AS kind, pr.run_date, 'Activo' AS status, c.* EXCLUDE (snapshot_date),
         NULL::VARCHAR AS modality_prev, NULL::INTEGER AS credits_prev, NULL::DECIMAL(18,2) AS tuition_prev,
         NULL::VARCHAR AS municipality_prev, NULL::VARCHAR AS degree_level_prev, NULL::VARCHAR AS description
  FROM pairs pr JOIN snaps c ON c.snapshot_date = pr.run_date
  WHERE NOT EXISTS (SELECT 1 FROM snaps q WHERE q.snapshot_date = pr.previous_date AND q.programme_code = c.programme_code)
  UNION ALL
  SELECT 'removed', pr.run_date, 'Inactivo', p.* EXCLUDE (snapshot_date), NULL, NULL, NULL, NULL, NULL, NULL
  FROM pairs pr JOIN snaps p ON p.snapshot_date = pr.previous_date
  WHERE NOT EXISTS (SELECT 1 FROM snaps q WHERE q.snapshot_date = pr.run_date AND q.programme_code = p.programme_code)
  UNION ALL
  SELECT 'modified', run_date, 'Activo', file_path, row_no, institution_code, institution_name, sector,
         department, municipality, programme_code, programme_name, modality, credits, duration_periods, period_unit,
         tuition, admission_frequency, registration_date, field_broad, field_narrow, field_detailed, knowledge_area,
         degree_level, modality_prev, credits_prev, tuition_prev, municipality_prev, degree_level_prev, description
  FROM described
),
changes AS (
  SELECT * FROM changes_all WHERE run_date = (SELECT d FROM cur_date)
),
enriched_all AS (
  SELECT ch.*, coalesce(lp.division, 'Sin clasificar') AS division, lp.lookup_row
  FROM changes_all ch LEFT JOIN lookup_pairs lp ON ch.field_detailed IS NOT DISTINCT FROM lp.detailed_field
),
enriched AS (
  SELECT * FROM enriched_all WHERE run_date = (SELECT d FROM cur_date)
)
