-- uses: signals, signal_correlations
SELECT * FROM signal_correlations
