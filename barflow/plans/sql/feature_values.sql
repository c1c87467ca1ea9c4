-- uses: build_feature_table
UNPIVOT (SELECT * EXCLUDE (open_price, high_price, low_price, close_price, volume,
                           ma_10, ma_50, volume_ma_10, volume_ma_50) FROM build_feature_table)
ON COLUMNS(* EXCLUDE (symbol, bar_date)) INTO NAME feature VALUE x
