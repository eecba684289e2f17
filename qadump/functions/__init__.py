"""Column expressions for recognising, decoding and converting dump values."""
