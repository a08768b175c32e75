"""Storage layer: datasets, topics, versioned tables, the archive and scratch directories."""
