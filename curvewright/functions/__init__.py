"""Column expressions: arithmetic on market data, regime labels, calendars and text parsing."""
