-- uses: live_features, feature_values
SELECT symbol, bar_date, feature, live_value, x AS batch_value, live_value - x AS gap
FROM (UNPIVOT live_features ON COLUMNS(* EXCLUDE (symbol, bar_date, bars_behind, close_price))
      INTO NAME feature VALUE live_value)
JOIN feature_values USING (symbol, bar_date, feature)
