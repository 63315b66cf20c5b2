"""Models that are fitted on training data, saved, reloaded and applied to any dataset."""
