-- uses: dated_runs
WITH falls AS (
    SELECT account_id, run_date, worth, row_number() OVER w AS turn, max(worth) OVER w AS peak,
           (worth - peak) / peak * 100 AS fall
    FROM dated_runs WHERE worth > 0 WINDOW w AS (PARTITION BY account_id ORDER BY run_time, run_id)
), trough AS (
    SELECT * FROM falls QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY fall, turn) = 1
)
SELECT account_id, trough.fall AS max_drawdown_pct, trough.peak AS peak_value,
       arg_min(falls.run_date, falls.turn) FILTER (falls.worth = trough.peak) AS peak_date,
       trough.worth AS trough_value, trough.run_date AS trough_date,
       arg_min(falls.run_date, falls.turn) FILTER (falls.turn > trough.turn AND falls.worth >= trough.peak)
           AS recovery_date
FROM trough JOIN falls USING (account_id) GROUP BY ALL HAVING count(*) >= 2
