"""Statistical models of the version history and the screen, trained on the cluster."""
