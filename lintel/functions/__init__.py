"""Column expressions for text, dates, JSON documents and regulatory stamps."""
