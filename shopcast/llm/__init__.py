"""Building blocks for preparing text corpora: language, quality, duplicates, packing."""
