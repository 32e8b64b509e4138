"""Storage layer: the feature store, feature log, snapshots and transaction tables."""
