"""Model inference, registry lookup and training."""
