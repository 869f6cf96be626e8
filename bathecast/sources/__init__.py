"""Sources and sinks: raw inputs and their formats, warehouse tables, and exports."""
