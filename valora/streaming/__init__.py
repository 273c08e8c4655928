"""streaming of valora."""
