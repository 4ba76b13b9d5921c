-- The rows of `tests` with the upper tail at `f` of the F distribution with `d1` and `d2` degrees
-- of freedom. With x = (d2 / d1) * tan(angle)^2 its density is proportional to
-- sin(angle)^(d1 - 1) * cos(angle)^(d2 - 1), which Simpson's rule integrates well.
WITH ranges AS (
    SELECT *, atan(sqrt(f * d1 / d2)) AS start,
           (least(pi() / 2, start + 12 / sqrt(d2)) - start) / 2000 AS step
    FROM tests
),
tails AS (
    SELECT * EXCLUDE (start, step),
           2 * exp(lgamma((d1 + d2) / 2) - lgamma(nullif(d1, 0) / 2) - lgamma(nullif(d2, 0) / 2))
           * step / 3 * list_sum([
               (CASE WHEN i IN (0, 2000) THEN 1 ELSE 2 + 2 * (i % 2) END)
               * sin(start + i * step) ** (d1 - 1) * abs(cos(start + i * step)) ** (d2 - 1)
               FOR i IN range(2001)
           ]) AS tail
    FROM ranges
)
SELECT * EXCLUDE (tail), CASE WHEN tail < 1e-12 THEN 0 ELSE tail END AS p_value FROM tails
