"""Column functions. All are native Spark expressions except the strict JSON decoders."""
