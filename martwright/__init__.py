"""Build validated tables, history snapshots, forecasts and vector search indexes from raw CSV and JSON."""

from martwright.session import build_session
from martwright.sinks.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
__version__ = "0.1.0"
