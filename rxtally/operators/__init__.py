"""Generic DataFrame operators that take column names and return exact results even on heavily skewed keys."""
