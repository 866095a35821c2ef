"""DataFrame operators: layers, history, marts, checks, ranking metrics and models."""
