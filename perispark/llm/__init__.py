"""Jobs that turn a document corpus into training data: cleaning, dedup, mixing, tokens."""
