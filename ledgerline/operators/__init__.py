"""Schema-free operators that keep working when one key holds a third of the rows."""

__all__ = []
