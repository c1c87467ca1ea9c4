SELECT run_id, entry_no, account_id, ticker, trade_signal, confidence,
       coalesce(nullif(regexp_extract(action_text, '^(BUY|SELL|HOLD|SKIP)'), ''), 'OTHER') AS action_type,
       try_cast(regexp_extract(action_text, '([0-9]+) shares', 1) AS BIGINT) AS qty,
       try_cast(regexp_extract(action_text, '~\$(-?[0-9]+(\.[0-9]+)?)?', 1) AS DOUBLE) AS price,
       try_cast(regexp_extract(action_text, '(-?[0-9]+(\.[0-9]+)?)%\)', 1) AS DOUBLE) AS pnl_pct,
       CASE WHEN contains(action_text, 'stop-loss') THEN 'stop_loss'
            WHEN contains(action_text, 'take-profit') THEN 'take_profit'
            WHEN contains(action_text, '(signal)') OR contains(action_text, 'confidence)') THEN 'signal'
            WHEN contains(action_text, 'keeping') THEN 'keep'
            WHEN contains(action_text, 'already pending') THEN 'pending'
            WHEN contains(action_text, 'not enough cash') THEN 'no_cash'
            WHEN contains(action_text, 'no buy signal') THEN 'no_signal' END AS reason
FROM (SELECT run_id, account_id, generate_subscripts(trades, 1)::INT AS entry_no, unnest(trades, recursive := true)
      FROM (SELECT DISTINCT ON (run_id) * FROM run_log))
