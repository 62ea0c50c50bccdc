"""Daily lakehouse ELT on Spark: incrementally load, publish and maintain feeds."""

from daylake.config import Feed, Layout, Retention
from daylake.session import get_spark
from daylake.store import Store

__all__ = ["Feed", "Layout", "Retention", "Store", "get_spark"]
