"""Time series transformations: bars from ticks, flows from snapshots, and unified closes."""
