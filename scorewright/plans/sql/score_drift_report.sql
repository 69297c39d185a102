-- Population stability index of each run of a model against the run before.
WITH s AS (
  SELECT DISTINCT score_id, run_id, model_name, p, scored_at
  FROM model_scores WHERE p IS NOT NULL AND NOT (CAST(p AS VARCHAR) IN ('nan', '-nan'))),
r AS (
  SELECT model_name, run_id, count(*) AS n,
         lag(run_id) OVER (PARTITION BY model_name ORDER BY min(scored_at), run_id) AS previous_run_id
  FROM s GROUP BY model_name, run_id),
e AS (SELECT CAST(i AS DOUBLE) * 0.1::DOUBLE AS edge FROM range(1, 10) t(i)),
c AS (
  SELECT model_name, run_id, (SELECT count(*) FROM e WHERE p > edge) AS bin, count(*) AS c
  FROM s GROUP BY ALL),
b AS (
  SELECT r.model_name, r.run_id, CAST(t.bin AS INT) AS bin, r.previous_run_id,
         coalesce(now.c, 0) / r.n AS share, coalesce(before.c, 0) / p.n AS previous_share
  FROM r JOIN r AS p ON p.model_name = r.model_name AND p.run_id = r.previous_run_id
  CROSS JOIN range(10) t(bin)
  LEFT JOIN c AS now ON now.model_name = r.model_name AND now.run_id = r.run_id AND now.bin = t.bin
  LEFT JOIN c AS before ON before.model_name = r.model_name AND before.run_id = r.previous_run_id
    AND before.bin = t.bin
  WHERE now.c > 0 OR before.c > 0),
f AS (
  SELECT *, CASE WHEN share = 0 THEN 0.0001::DOUBLE ELSE share END AS a,
         CASE WHEN previous_share = 0 THEN 0.0001::DOUBLE ELSE previous_share END AS b FROM b)
SELECT model_name, run_id, bin, previous_run_id, share, previous_share, (a - b) * ln(a / b) AS contribution,
       sum((a - b) * ln(a / b)) OVER (PARTITION BY model_name, run_id) AS psi
FROM f
