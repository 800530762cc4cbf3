"""Models trained on calling behaviour and the call graph."""
