"""Storage for staged intermediate results and published, versioned tables."""
