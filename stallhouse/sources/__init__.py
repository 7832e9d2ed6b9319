"""Sources and sinks: schema definitions, flat exports, CSV files and warehouse tables."""
