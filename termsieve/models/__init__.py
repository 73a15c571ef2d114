"""Models trained on the selected terms. Each is saved to a directory and loaded for inference."""
