"""Demand forecasting for large panels of monthly product sales, on Apache Spark."""

from shelfcast.session import build_session
from shelfcast.settings import Settings

__all__ = ["Settings", "build_session"]
