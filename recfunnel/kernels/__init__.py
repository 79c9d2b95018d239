"""NumPy routines for the bounded piece of work that one task holds."""
