"""Sources and sinks: raw feeds, HTTP pages, CSV, catalog tables, JDBC databases."""
