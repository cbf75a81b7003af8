"""Structured Streaming jobs over monthly trip files arriving in a landing folder.

Every job keeps its progress in a checkpoint folder, so it can be stopped
and restarted at any point; a restart resumes after the last committed
micro-batch and counts no record twice.
"""
