"""Jobs that build, export and import the 16-column catalogue."""
