"""operators of valora."""
