"""Training-data operators: clean, deduplicate, search, mix, tokenize and format text corpora."""
