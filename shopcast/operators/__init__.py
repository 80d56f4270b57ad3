"""DataFrame building blocks: cleaning, joins, roll-ups, windows, models."""
