"""Storage layer: day tables, copies and the views over them."""

from daylake.store.catalog import Layer
from daylake.store.copies import Copies
from daylake.store.store import Store
from daylake.store.table import StoredTable

__all__ = ["Copies", "Layer", "Store", "StoredTable"]
