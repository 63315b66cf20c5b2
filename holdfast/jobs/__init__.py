"""End-to-end jobs. Each validates its inputs, runs its stages and publishes outputs atomically."""
