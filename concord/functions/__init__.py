"""Scalar expressions: text canonicalisation, cell equality, price arithmetic, run stamps."""
