"""DataFrame -> DataFrame operators used by the plans."""
