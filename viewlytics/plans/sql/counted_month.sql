-- Bronze rows of June that count as viewing, with their category.
SELECT b.*, c.category FROM ({bronze_rows}) b JOIN app_categories c ON b.AppName = c.app_name
WHERE b."Date" BETWEEN DATE '2025-06-01' AND DATE '2025-06-30' AND length(b.Contract) > 1 AND b.TotalDuration > 0
