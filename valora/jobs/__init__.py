"""jobs of valora."""
