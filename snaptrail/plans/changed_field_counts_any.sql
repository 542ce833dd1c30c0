WITH
-- @ledgers
SELECT field, count(DISTINCT ledger_row) AS rows FROM (
  SELECT ledger_row, regexp_replace(split_part(part, ':', 1), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS field
  FROM (SELECT ledger_row, unnest(string_split(description, ' | ')) AS part FROM ledger_changes WHERE description IS NOT NULL)
) GROUP BY field
