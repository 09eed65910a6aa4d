"""The late-delivery model: features, training and scoring."""
