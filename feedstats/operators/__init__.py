"""DataFrame transforms the reports are built from."""
