"""Column expressions: JSON typing, record decoders, calendar rules, text splitting."""
