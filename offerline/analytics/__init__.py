"""Sales analytics for the catalogue, its history and the warehouse."""
