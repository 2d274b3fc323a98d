-- uses: filter_lookback
SELECT * FROM filter_lookback
