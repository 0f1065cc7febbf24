"""Generic DataFrame operators: keys, thresholds and columns are arguments."""
