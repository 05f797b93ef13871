"""I/O for input tables, published source files, warehouse tables and scratch space."""
