-- uses: execute_trades, position_exits
SELECT account_id, symbol AS ticker, '2024-07-01T13:00:00' AS decided_at, trade_signal,
       CASE WHEN reason = 'stop_loss' THEN printf('SELL %d shares (stop-loss hit: %.2f%%)', qty, pnl * 100)
            WHEN reason = 'take_profit' THEN printf('SELL %d shares (take-profit: %.2f%%)', qty, pnl * 100)
            WHEN action_type = 'SELL' THEN printf('SELL %d shares (signal)', qty)
            WHEN reason = 'keep' THEN printf('HOLD (keeping %d shares, P/L: %.2f%%)', qty, pnl * 100)
            WHEN action_type = 'BUY' THEN printf(
                'BUY %d shares @ ~$%.2f (~$%s%,d, %d%% confidence)', qty, price, if(signbit(dollars), '-', ''),
                round_even(abs(dollars), 0)::BIGINT, round_even(confidence * 100, 0)::INT)
            WHEN reason = 'pending' THEN 'SKIP (order already pending)'
            WHEN reason = 'no_cash' THEN printf('SKIP (not enough cash for 1 share, need ~$%.2f)', price)
            WHEN reason = 'no_signal' THEN 'SKIP (no position, no buy signal)'
            ELSE 'NONE' END AS action_text,
       printf('%.4f', confidence)::DOUBLE AS confidence
FROM execute_trades LEFT JOIN (SELECT account_id, symbol, pnl FROM position_exits) USING (account_id, symbol)
