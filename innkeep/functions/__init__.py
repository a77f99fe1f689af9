"""Column-level helpers. Every helper returns a native Spark expression (no Python UDFs)."""
