-- A correctly stored bronze table: every contract column present with its type.
SELECT * FROM (VALUES ('Date', 'ok', 'date'), ('Index', 'ok', 'string'), ('Type', 'ok', 'string'), ('Id', 'ok', 'string'),
  ('Score', 'ok', 'bigint'), ('Contract', 'ok', 'string'), ('Mac', 'ok', 'string'), ('TotalDuration', 'ok', 'bigint'),
  ('AppName', 'ok', 'string')) t("column", status, found_type)
