"""Lazy DataFrame-to-DataFrame transforms; none of them touches storage."""
