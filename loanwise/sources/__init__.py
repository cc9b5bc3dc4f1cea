"""Sources, sinks and the catalog: everything that touches storage."""
