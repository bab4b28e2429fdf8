"""Scheduler entry points. Each job takes input and output locations, runs once and writes its results."""
