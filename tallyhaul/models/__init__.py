"""Models trained on delivery history and evaluated on a later holdout period."""
