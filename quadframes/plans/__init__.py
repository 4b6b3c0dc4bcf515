"""Query plan utilities: lineage truncation, shuffle pruning, skew handling and row numbering."""
