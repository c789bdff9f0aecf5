"""Cost, reliability and load reports on the call log."""
