"""I/O for input tables, versioned output folders, scratch space and the catalog."""
