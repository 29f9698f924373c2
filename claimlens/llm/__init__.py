"""Text preparation for training corpora: tokens, languages, quality, duplicates, packing."""
