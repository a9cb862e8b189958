"""Statistical models, fitted either per symbol within Spark groups or across all symbols with distributed training."""
