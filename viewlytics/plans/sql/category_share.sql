-- Share of each category in a contract's counted watch time.
WITH p AS ({category_pivot}),
t AS (SELECT *, TVDuration + MovieDuration + SportDuration + ChildDuration + RelaxDuration AS total FROM p)
SELECT Contract, TVDuration / total AS tv_share, MovieDuration / total AS movie_share,
  SportDuration / total AS sport_share, ChildDuration / total AS child_share, RelaxDuration / total AS relax_share
FROM t
