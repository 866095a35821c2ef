"""Fixed-schema feed readers, layer schemas, sinks and the layer catalog."""
