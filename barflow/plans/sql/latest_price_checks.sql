-- uses: good_trades, latest_trade_prices
SELECT symbol, trade_id, traded_at, price, recent_median,
       NOT usable OR recent_median IS NULL OR price > 2 * recent_median OR 2 * price < recent_median AS is_suspect
FROM latest_trade_prices LEFT JOIN (
    SELECT symbol, list_median(list(price ORDER BY traded_at DESC, trade_id DESC)[:21]) AS recent_median
    FROM good_trades ANTI JOIN latest_trade_prices USING (symbol, trade_id) GROUP BY symbol
) USING (symbol)
