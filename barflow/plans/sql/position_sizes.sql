-- uses: funded_signals
SELECT account_id, symbol, confidence, (portion * 100)::INT AS size_pct, funds * portion AS dollars, quoted AS price,
       if(quoted = 0, 1, greatest(round((dollars - dollars % quoted) / quoted), 0))::BIGINT AS qty,
       quoted = 0 AS quote_missing
FROM funded_signals WHERE trade_signal = 'BUY'
