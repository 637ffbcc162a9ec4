"""I/O for source tables, CSV exchange files, versioned tables and run metadata."""
