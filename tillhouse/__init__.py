"""Tillhouse: a retail sales and inventory data warehouse built on PySpark."""

from tillhouse.session import build_session
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.warehouse import Warehouse

__all__ = ["Inputs", "Warehouse", "build_session"]
