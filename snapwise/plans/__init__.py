"""The hospital cost-versus-quality pipeline composed from the operators."""
