SELECT account_id, account_status, cash, portfolio_value, (portfolio_value - 100000) / 100000 * 100 AS total_return_pct,
       (SELECT count(*) FROM open_positions WHERE account_id = typed.account_id) AS n_positions
FROM (SELECT account_id, account_status,
             try_cast(regexp_extract(cash, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS cash,
             try_cast(regexp_extract(portfolio_value, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS portfolio_value
      FROM accounts) AS typed
