"""Domain pipelines built from the generic operators: epidemic, games, videos and the panel."""
