"""Tables written between steps."""

from shoplens.sources.publish import written

__all__ = ["written"]
