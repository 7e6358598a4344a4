"""PySpark reports, audits, validated writes and streaming jobs for a container cluster's inventory."""

from fleetledger.session import create_session
from fleetledger.sources.inventory import Inventory, open_inventory

__all__ = ["Inventory", "create_session", "open_inventory"]
