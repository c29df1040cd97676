"""Sources and sinks: source extracts as typed tables, and delivered CSV text."""
