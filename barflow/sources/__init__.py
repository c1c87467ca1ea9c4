"""Data sources and sinks: schema definitions, file formats, warehouse tables and external services."""
