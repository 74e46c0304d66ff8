"""Data I/O: table schemas, output directories, versioned tables and the run journal."""
