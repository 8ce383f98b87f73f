"""Feature encoding, model training and evaluation."""
