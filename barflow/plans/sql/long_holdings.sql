-- uses: open_positions_report
SELECT account_id, symbol, typed.qty, entry_price, opened_at
FROM open_positions_report AS typed JOIN open_positions USING (account_id, symbol)
WHERE typed.qty > 0 AND entry_price > 0
