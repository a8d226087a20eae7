"""Daily warehouse productivity metrics. GOH stands for garments on hangers."""
