"""DataFrame operators: ordering, fraud rule, windows, decoding, topics, sketches."""
