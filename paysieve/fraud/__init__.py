"""Detection of potential fraud and double charges in clean transactions."""
