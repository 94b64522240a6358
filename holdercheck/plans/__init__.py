"""Batch jobs. Each reads one warehouse version and commits the next, which makes it safe to restart."""
