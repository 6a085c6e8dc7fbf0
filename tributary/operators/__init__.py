"""DataFrame -> DataFrame operators that work on batch and streaming inputs."""
