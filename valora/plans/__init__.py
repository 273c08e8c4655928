"""plans of valora."""
