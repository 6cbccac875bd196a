"""Sources and sinks: page tables, validation, snapshot files, stored tables."""
