"""Table definitions and the storage layer that jobs use to read and write them."""
