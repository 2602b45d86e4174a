"""Table sources and sinks: directories, published versions, databases and the catalog."""
