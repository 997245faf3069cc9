"""Models trained on historical trips and applied to later ones."""
