"""Sources and sinks: raw report readers, the CSV export, star-table folders and the warehouse."""
