"""Sources and sinks: landed tables, the file catalogue, archives, ledgers, exports."""
