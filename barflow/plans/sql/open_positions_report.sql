SELECT account_id, symbol,
       try_cast(regexp_extract(qty, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS qty,
       try_cast(regexp_extract(avg_entry_price, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS entry_price,
       try_cast(regexp_extract(current_price, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS current_price,
       try_cast(regexp_extract(unrealized_pl, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS pnl_dollars,
       try_cast(regexp_extract(unrealized_plpc, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) * 100 AS pnl_pct,
       EXISTS (SELECT 1 FROM watchlists WHERE account_id = held.account_id AND symbol = held.symbol) AS is_watched
FROM open_positions AS held
