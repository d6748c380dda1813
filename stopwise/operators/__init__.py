"""DataFrame operators: ingestion steps and reusable transformations that tolerate key skew."""
