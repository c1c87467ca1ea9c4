-- uses: daily_indicators
SELECT symbol, bar_date, return_cc, return_oc, overnight_gap, upside, downside FROM daily_indicators
