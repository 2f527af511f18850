"""Statistical models of demand, stockouts, prices and stores, fitted on the silver layer."""
