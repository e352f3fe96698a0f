"""Column functions: dimension text, cell labels, fact parsing, dates, normalization."""
