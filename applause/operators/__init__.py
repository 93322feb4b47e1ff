"""DataFrame-to-DataFrame stages shared by batch and streaming jobs."""
