-- Late lines per day: already delivered on time, new, and the on-time rows.
WITH inv AS ({log_file_inventory}),
b AS (SELECT i.is_late, i.file_date AS "Date", v._index, v._type, v._id, v._score, v._source.Contract AS c,
        v._source.Mac AS m, v._source.TotalDuration AS d, v._source.AppName AS a
      FROM view_logs v JOIN inv i USING (file_path) WHERE i.file_date IS NOT NULL),
late_days AS (SELECT DISTINCT "Date" FROM b WHERE is_late),
g AS (SELECT "Date", count(*) FILTER (WHERE is_late) AS late, count(*) FILTER (WHERE NOT is_late) AS on_time
      FROM b WHERE "Date" IN (SELECT "Date" FROM late_days)
      GROUP BY "Date", _index, _type, _id, _score, c, m, d, a)
SELECT "Date", CAST(sum(late) AS BIGINT) AS late_rows,
  CAST(sum(CASE WHEN on_time > 0 THEN late ELSE 0 END) AS BIGINT) AS already_delivered,
  CAST(sum(CASE WHEN on_time = 0 THEN late ELSE 0 END) AS BIGINT) AS new_rows,
  CAST(sum(on_time) AS BIGINT) AS on_time_rows
FROM g GROUP BY "Date"
