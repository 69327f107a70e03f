"""Sources and sinks: landing tables, landing CSV folders, weather, CSV exports."""
