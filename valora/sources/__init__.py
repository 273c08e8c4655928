"""sources of valora."""
