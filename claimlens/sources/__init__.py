"""Input schemas, readers with their cleaning steps, and versioned table sinks."""
