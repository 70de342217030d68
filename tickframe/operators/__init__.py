"""DataFrame-to-DataFrame steps of the market-data and finance jobs."""
