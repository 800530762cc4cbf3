"""Graph algorithms that trigger their own Spark jobs. Most are iterative."""
