"""Readers of deliveries, the versioned table store and the export sinks."""
