"""Training-data operators: de-duplication, filtering, mixing, sharding and scans over document tables."""
