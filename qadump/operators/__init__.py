"""DataFrame operators: parse, validate, export and the write-only-if-empty table sink."""
