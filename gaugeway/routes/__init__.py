"""Air route networks: graphs built from flight records or from vertex and edge lists."""
