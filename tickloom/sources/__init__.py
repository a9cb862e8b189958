"""Data sources and sinks: landed inputs, the table store, topics and databases."""
