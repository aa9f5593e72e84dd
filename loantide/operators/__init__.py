"""DataFrame transformations for news tone, economic series, loans and the modelling table."""
