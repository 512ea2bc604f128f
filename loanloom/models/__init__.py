"""Components of a trained model: the feature encoding and the tree ensemble."""
