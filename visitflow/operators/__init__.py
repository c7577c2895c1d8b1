"""DataFrame -> DataFrame operators over the typed action log."""
