"""Composed jobs: the file-based report route and the load-and-transform route."""
