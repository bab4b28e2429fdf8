"""Data sources and sinks: input tables, stored tables, topics, the model store and the run log."""
