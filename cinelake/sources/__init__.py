"""Sources and sinks: landed tables, listing pages, CSV stages, exports, JDBC."""
