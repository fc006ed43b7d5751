"""Labels, predicates and scalar functions over crash rows."""

from crashlens.functions import labels, levels, predicates

__all__ = ["labels", "levels", "predicates"]
