"""Iterative, distributed training: boosting, hyperparameter search, leaf refits and calibration."""
