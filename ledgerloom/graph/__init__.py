"""The address graph: snapshots, degrees, components, shortest paths and centralities."""
