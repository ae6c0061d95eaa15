"""Column expressions and adapters that wrap user code as UDFs."""
