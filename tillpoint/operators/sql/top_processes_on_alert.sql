WITH d AS (SELECT * FROM host_samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1),
c AS (
  SELECT *, 100.0 - cpu_idle AS cpu_pct,
    CASE WHEN mem_total_kb IS NULL OR mem_total_kb = 0 OR mem_available_kb IS NULL THEN NULL
         ELSE CAST(sign(100 * (mem_total_kb - mem_available_kb)) * (abs(100 * (mem_total_kb - mem_available_kb)) // mem_total_kb) AS INTEGER) END AS mem_pct,
    CASE WHEN mem_total_kb IS NULL OR mem_total_kb = 0 OR mem_available_kb IS NULL THEN 'invalid'
         WHEN sign(100 * (mem_total_kb - mem_available_kb)) * (abs(100 * (mem_total_kb - mem_available_kb)) // mem_total_kb) > 80 THEN 'alert' ELSE 'ok' END AS state
  FROM d
)
, p AS (SELECT sample_id, host, ts, unnest(processes) AS p FROM c WHERE state = 'alert'),
r AS (SELECT sample_id, host, ts, p.pid AS pid, p.command AS command, p.mem_pct AS mem_pct, p.cpu_pct AS cpu_pct,
        row_number() OVER (PARTITION BY sample_id ORDER BY p.mem_pct DESC NULLS LAST, p.pid, p.command) AS rank
      FROM p WHERE p IS NOT NULL)
SELECT sample_id, host, ts, CAST(rank AS INTEGER) AS rank, pid, command, mem_pct, cpu_pct FROM r WHERE rank <= 9
