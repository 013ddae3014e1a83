"""Site navigation jobs: path analysis, conversions and the page graph."""
