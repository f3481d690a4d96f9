"""Writers for silver, gold and serving tables."""


__all__ = ["writers"]
