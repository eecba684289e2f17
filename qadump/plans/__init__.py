"""Jobs over a whole dump: checks, loads, exports and one-call runs into a new dataset."""
