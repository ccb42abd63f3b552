WITH d AS (SELECT * FROM host_samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1),
c AS (
  SELECT sample_id, host, ts,
    CAST(sign(100 * (mem_total_kb - mem_available_kb)) * (abs(100 * (mem_total_kb - mem_available_kb)) // mem_total_kb) AS INTEGER) AS mem_pct
  FROM d WHERE mem_total_kb <> 0 AND mem_available_kb IS NOT NULL
), runs AS (
  SELECT *, count(*) FILTER (WHERE mem_pct <= 80) OVER (PARTITION BY host ORDER BY ts, sample_id ROWS UNBOUNDED PRECEDING) AS run FROM c
)
SELECT list(sample_id ORDER BY ts, sample_id)[1] AS first_sample_id, host, min(ts) AS started_at, max(ts) AS last_alert_at,
       count(*) AS alerts, max(mem_pct) AS peak_mem_pct
FROM runs WHERE mem_pct > 80 GROUP BY host, run
