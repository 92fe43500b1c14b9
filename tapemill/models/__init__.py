"""Models fitted on the cluster, either across all symbols or per symbol."""
