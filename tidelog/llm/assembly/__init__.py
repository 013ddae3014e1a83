"""Training set assembly: source mixing, sequence packing and sharding."""
