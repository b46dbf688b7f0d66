"""DataFrame -> DataFrame operators of the reconciliation."""
