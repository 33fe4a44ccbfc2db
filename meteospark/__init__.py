"""Load, archive and analyse weather observations with Spark."""
