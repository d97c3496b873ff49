"""Reports and models built on the star schema and the transaction feed."""
