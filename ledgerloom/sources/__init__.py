"""I/O for tables, staging, CSV, landing files, scratch space and the blockchain node."""
