"""Models trained on posts and hand-labelled names."""
