"""Test data builders and a row-by-row reference implementation that shares no code with the library."""
