"""Report plans: each function builds one lazy report DataFrame from its inputs."""
