"""DataFrame operators: windows, throttling, store, joins, labels, metrics, drift, models."""
