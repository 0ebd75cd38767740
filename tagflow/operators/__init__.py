"""DataFrame → DataFrame transforms, usable on batch and streaming frames alike."""
