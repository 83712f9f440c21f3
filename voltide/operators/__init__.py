"""DataFrame-to-DataFrame operators: curves, realized volatility, ingestion and audit."""
