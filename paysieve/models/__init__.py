"""Models trained on clean transactions."""
