"""Column expressions: recording paths, body parsing, signal statistics and spectra."""
