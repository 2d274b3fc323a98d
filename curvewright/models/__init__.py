"""Statistical models, fitted per market in its task or across all markets by aggregation."""
