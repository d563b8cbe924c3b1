"""Low-cost estimates with known error bounds, using mergeable sketches and deterministic samples."""
