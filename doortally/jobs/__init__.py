"""Scheduled batch jobs. Each reads a source directory, maintains tables in a target directory, and is safe to rerun."""
