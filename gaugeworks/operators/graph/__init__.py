"""Graph algorithms built on joins and aggregations. Edges have ``src`` and ``dst``; vertices have ``id``."""
