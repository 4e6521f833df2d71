"""Table readers, raw-line validation and report sinks."""
