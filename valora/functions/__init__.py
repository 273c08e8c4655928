"""functions of valora."""
