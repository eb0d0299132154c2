-- Category sums plus the most-watched label; ties go to the greatest label.
WITH pv AS ({category_pivot})
SELECT *, (
  SELECT l FROM (VALUES (TVDuration, 'TV'), (MovieDuration, 'Movie'), (SportDuration, 'Sport'),
                        (ChildDuration, 'Child'), (RelaxDuration, 'Relax')) v(x, l)
  ORDER BY x DESC, l DESC LIMIT 1) AS MostWatch
FROM pv
