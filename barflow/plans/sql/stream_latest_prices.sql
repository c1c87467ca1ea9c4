-- uses: latest_trade_prices
SELECT * FROM latest_trade_prices
