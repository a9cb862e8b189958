"""Stock-market data processing on Spark: ingestion, storage, streaming statistics and analytics."""

from tickloom.session import build_session, configure

__all__ = ["build_session", "configure"]
