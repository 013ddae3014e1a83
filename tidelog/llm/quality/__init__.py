"""Document quality filtering using rules and a learned quality score."""
