"""Sources and sinks: landing CSV lines, JSON intent documents, tables."""
