"""Transaction-level and card history features, and their encoding as model inputs."""
