-- uses: funded_signals, position_exits, pending_symbols
WITH RECURSIVE ruled AS (
    SELECT watched.*, held.qty AS held_qty,
           CASE WHEN held.reason IS NOT NULL THEN [held.action_type, held.reason]
                WHEN watched.trade_signal = 'HOLD' THEN ['SKIP', 'no_signal']
                WHEN n_orders > 0 THEN ['SKIP', 'pending'] END AS outcome
    FROM funded_signals AS watched
    LEFT JOIN position_exits AS held USING (account_id, symbol)
    LEFT JOIN pending_symbols USING (account_id, symbol)
), buys AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY list_rank) AS turn FROM ruled WHERE outcome IS NULL
), spent AS (
    SELECT DISTINCT account_id, NULL::VARCHAR AS symbol, 0::BIGINT AS turn, 0::DOUBLE AS dollars,
           0::BIGINT AS shares, funds AS remaining
    FROM buys
    UNION ALL
    SELECT buys.account_id, buys.symbol, buys.turn, remaining * portion AS budget,
           if(quoted = 0, 1, greatest(round((budget - budget % quoted) / quoted), 0))::BIGINT AS bought,
           if(bought > 0, remaining - bought * quoted, remaining)
    FROM spent JOIN buys ON buys.account_id = spent.account_id AND buys.turn = spent.turn + 1
)
SELECT account_id, symbol, list_rank, trade_signal, confidence,
       coalesce(outcome[1], if(shares > 0, 'BUY', 'SKIP')) AS action_type,
       coalesce(outcome[2], if(shares > 0, 'signal', 'no_cash')) AS reason,
       coalesce(shares, held_qty) AS qty, CASE WHEN outcome IS NULL THEN quoted END AS price, dollars
FROM ruled LEFT JOIN spent USING (account_id, symbol)
