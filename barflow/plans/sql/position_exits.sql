-- uses: watchlist_signals
WITH typed AS (
    SELECT account_id, symbol, trade_signal,
           try_cast(regexp_extract(qty, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS amount,
           CASE WHEN amount > 0 AND amount = floor(amount) THEN amount::BIGINT END AS shares,
           try_cast(regexp_extract(unrealized_plpc, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS pnl,
           CASE WHEN shares IS NULL OR pnl IS NULL THEN ['NONE', 'invalid']
                WHEN pnl <= -0.02 THEN ['SELL', 'stop_loss']
                WHEN pnl >= 0.05 THEN ['SELL', 'take_profit']
                WHEN trade_signal = 'HOLD' THEN ['SELL', 'signal'] ELSE ['HOLD', 'keep'] END AS outcome
    FROM open_positions JOIN watchlist_signals USING (account_id, symbol)
)
SELECT account_id, symbol, trade_signal, shares AS qty, pnl, outcome[1] AS action_type, outcome[2] AS reason
FROM typed
