-- Contract checks of correct gold: every check reports 0.
SELECT column_name AS "column", "check", CAST(0 AS BIGINT) AS violations FROM (
  SELECT unnest(['Contract','TVDuration','MovieDuration','SportDuration','ChildDuration','RelaxDuration',
    'MostWatch','SumDuration','RFM','TypeOfCustomers','is_current','effective_time','end_time']) AS column_name,
    'type' AS "check"
  UNION ALL
  SELECT unnest(['Contract','TVDuration','MovieDuration','SportDuration','ChildDuration','RelaxDuration',
    'MostWatch','SumDuration','RFM','TypeOfCustomers','is_current','effective_time']), 'not_null'
  UNION ALL SELECT 'Contract', 'unique'
)
