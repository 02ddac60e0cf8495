"""Jobs that reconstruct and analyse historical state from the edit feed."""
