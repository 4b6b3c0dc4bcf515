"""Column expressions over RDF terms, using only built-in Spark functions and no Python UDFs."""
