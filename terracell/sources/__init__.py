"""Table scans with declared schemas, flattening of landed API responses, and sinks."""
