"""Column expressions: wall-clock and UTC time handling, log-line parsing."""
