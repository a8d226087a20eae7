"""Storage layer: published tables with declared layouts, and the cluster's shared working directory."""
