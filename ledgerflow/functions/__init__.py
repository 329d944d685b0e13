"""Column expressions: keys, binary cells, XML messages and dates."""
