-- Each distinct bronze row once.
SELECT DISTINCT * FROM ({bronze_rows})
