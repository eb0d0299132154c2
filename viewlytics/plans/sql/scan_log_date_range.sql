-- Bronze rows of files dated 2025-06-10 to 2025-06-20.
SELECT * FROM ({bronze_rows}) WHERE "Date" BETWEEN DATE '2025-06-10' AND DATE '2025-06-20'
